WITH customers AS (
    SELECT customer_id, list_sort(list(DISTINCT effective_date)) AS starts FROM sold_policies
    GROUP BY ALL
)
SELECT count(*) AS total_customers,
    sum(if(starts[2] - starts[1] <= 30, 1, 0))::BIGINT AS customers_attached_within_30_days,
    (round(10000 * customers_attached_within_30_days / total_customers) / 100)::DECIMAL(5, 2)
        AS attachment_rate_30_days_pct
FROM customers
