-- Each policy's book row and load winners, numbered in the order in which they took effect.
SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY is_raw, load_timestamp) AS step
FROM (SELECT *, false AS is_raw FROM policy_book UNION ALL SELECT *, true FROM policy_load_winners)
