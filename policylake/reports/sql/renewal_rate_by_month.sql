WITH terms AS (
    SELECT customer_id, upper(trim(policy_type, ' ')) AS policy_type,
        effective_date, expiration_date
    FROM policy_book
    WHERE effective_date < expiration_date
), expiries AS (
    SELECT date_trunc('month', expiration_date)::DATE AS expiry_month, policy_type, EXISTS (
        SELECT * FROM terms later
        WHERE later.customer_id = ended.customer_id
            AND later.policy_type IS NOT DISTINCT FROM ended.policy_type
            AND later.effective_date - ended.expiration_date BETWEEN 0 AND 30
    ) AS is_renewed
    FROM terms ended
    WHERE expiration_date + 30 < DATE '2025-07-01'
)
SELECT expiry_month, policy_type, count(*) AS expiring_policies,
    count(*) FILTER (is_renewed) AS renewed_policies,
    ((20000 * renewed_policies + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS renewal_pct
FROM expiries
GROUP BY expiry_month, policy_type
