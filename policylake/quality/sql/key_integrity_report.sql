WITH checks (check_name, rows_checked, violations) AS (
    SELECT 'raw_policy_null_key', count(*), count(*) - count(policy_number) FROM policies_raw
    UNION ALL
    SELECT 'raw_policy_duplicate_key', count(*),
        count(policy_number) - count(DISTINCT (policy_number, load_timestamp))
            FILTER (policy_number IS NOT NULL)
    FROM policies_raw
    UNION ALL
    SELECT 'raw_claim_null_key', count(*), count(*) - count(claim_id) FROM claim_texts
    UNION ALL
    SELECT 'raw_claim_duplicate_key', count(*),
        count(claim_id) - count(DISTINCT (claim_id, load_timestamp)) FILTER (claim_id IS NOT NULL)
    FROM claim_texts
    UNION ALL
    SELECT 'raw_claim_orphan', count(*), count(c.policy_number) - count(p.policy_number)
    FROM claim_texts c
    LEFT JOIN (SELECT policy_number FROM policy_book UNION SELECT policy_number FROM policies_raw) p
        ON p.policy_number = c.policy_number
    UNION ALL
    SELECT 'policy_without_agent', count(*), count(*) - count(agent_id) FROM policy_book
    UNION ALL
    SELECT 'claim_orphan', count(*),
        count(*) FILTER (policy_number NOT IN (SELECT policy_number FROM policy_book))
    FROM claim_book
    UNION ALL
    SELECT 'claim_unknown_customer', count(*),
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM policy_book))
    FROM claim_book
)
SELECT *, violations = 0 AS passed FROM checks
