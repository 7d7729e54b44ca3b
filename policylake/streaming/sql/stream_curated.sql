SELECT claim_id, policy_number, upper(trim(claim_status, ' ')) AS claim_status,
    coalesce(upper(trim(claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID'), false)::INT
        AS closed_claim_flag,
    total_incurred AS claim_severity,
    upper(trim(policy_type, ' ')) AS policy_type, upper(trim(policy_status, ' ')) AS policy_status,
    c.load_timestamp
FROM stream_claims c
LEFT JOIN load_policies USING (policy_number)
