WITH recent AS (
    SELECT customer_id, policy_type,
        min(effective_date) OVER (PARTITION BY customer_id) AS first_day,
        effective_date - first_day AS day_no
    FROM sold_policies
    WHERE effective_date <= DATE '2025-07-01'
    QUALIFY first_day > DATE '2025-01-01'
), added AS (
    SELECT customer_id
    FROM recent r
    ANTI JOIN (SELECT * FROM recent WHERE day_no = 0) USING (customer_id, policy_type)
    WHERE r.day_no BETWEEN 1 AND 30 AND r.policy_type IS NOT NULL
)
SELECT count(DISTINCT r.customer_id) AS new_customers,
    count(DISTINCT a.customer_id) AS attached_customers,
    (round(10000 * attached_customers / nullif(new_customers, 0)) / 100)::DECIMAL(5, 2)
        AS attachment_pct
FROM recent r
LEFT JOIN added a ON a.customer_id = r.customer_id
