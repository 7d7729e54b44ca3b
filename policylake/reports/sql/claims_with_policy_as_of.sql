SELECT DISTINCT ON (c.claim_id)
    c.claim_id, c.policy_number, c.fnol_datetime, p.load_timestamp AS recorded_at, p.annual_premium,
    upper(trim(p.policy_status, ' ')) AS policy_status,
    upper(trim(p.policy_status, ' ')) IS NOT DISTINCT FROM 'ACTIVE' AS was_active
FROM newest_valid_claims c
LEFT JOIN policy_states p
    ON p.policy_number = c.policy_number AND p.load_timestamp <= c.fnol_datetime
ORDER BY p.step DESC
