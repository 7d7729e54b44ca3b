SELECT * FROM policy_load_winners
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY policy_number)
UNION ALL
SELECT * FROM policy_book ANTI JOIN valid_policies USING (policy_number)
