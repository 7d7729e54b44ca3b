SELECT k.customer_key, c.*,
    coalesce(p.created_at, TIMESTAMP '2026-03-01') AS created_at,
    TIMESTAMP '2026-03-01' AS updated_at
FROM book_customers c
JOIN assign_surrogate_keys k USING (customer_id)
LEFT JOIN prior_dim_customer p USING (customer_id)
UNION ALL
SELECT * FROM prior_dim_customer ANTI JOIN policy_book USING (customer_id)
