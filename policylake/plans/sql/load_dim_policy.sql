SELECT
    row_number() OVER (ORDER BY b.policy_number IS NULL, p.policy_number) AS policy_key,
    p.policy_number,
    upper(trim(COLUMNS(
        ['policy_type', 'payment_frequency', 'renewal_flag', 'policy_status', 'marital_status']
    ), ' ')),
    p.effective_date,
    p.expiration_date,
    if(b.policy_number IS NULL, TIMESTAMP '2026-03-01', TIMESTAMP '2025-07-01') AS created_at,
    TIMESTAMP '2026-03-01' AS updated_at
FROM load_policies p
LEFT JOIN (SELECT policy_number FROM policy_book) b ON b.policy_number = p.policy_number
