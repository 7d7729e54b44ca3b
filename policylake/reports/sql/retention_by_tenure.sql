WITH RECURSIVE notices AS (
    SELECT DISTINCT ON (prior_policy_number) *
    FROM (
        SELECT DISTINCT ON (policy_number) * FROM policy_renewals
        WHERE policy_number || prior_policy_number IS NOT NULL
        ORDER BY load_timestamp DESC, notice_id DESC
    )
    ORDER BY load_timestamp DESC, notice_id DESC
), links AS (
    SELECT earlier.policy_number, later.policy_number AS successor, later.annual_premium AS renewed_at
    FROM notices
    JOIN policy_book AS later ON later.policy_number = notices.policy_number
    JOIN policy_book AS earlier ON earlier.policy_number = notices.prior_policy_number
    WHERE later.effective_date > earlier.effective_date
), terms AS (
    SELECT policy_number, 1 AS term_no FROM policy_book
    WHERE policy_number NOT IN (SELECT successor FROM links)
    UNION ALL
    SELECT successor, term_no + 1 FROM terms JOIN links USING (policy_number)
), totals AS (
    SELECT upper(trim(policy_type, ' ')) AS policy_type, term_no,
        count(*) AS expired_policies, count(successor) AS renewed_policies,
        count(*) FILTER (renewed_at > annual_premium) AS dearer
    FROM policy_book JOIN terms USING (policy_number) LEFT JOIN links USING (policy_number)
    WHERE expiration_date <= DATE '2025-07-01'
    GROUP BY 1, 2
)
SELECT * EXCLUDE (dearer),
    (20000 * renewed_policies + expired_policies) // (2 * expired_policies) * 0.01 AS retention_pct,
    (20000 * dearer + renewed_policies) // nullif(2 * renewed_policies, 0) * 0.01 AS dearer_pct
FROM totals
