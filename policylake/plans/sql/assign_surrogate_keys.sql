SELECT customer_id, customer_key, false AS is_new FROM prior_dim_customer
UNION ALL
SELECT customer_id,
    (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer)
        + row_number() OVER (ORDER BY customer_id),
    true
FROM (SELECT customer_id FROM policy_book EXCEPT SELECT customer_id FROM prior_dim_customer)
