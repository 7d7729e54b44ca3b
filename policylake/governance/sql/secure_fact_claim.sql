SELECT viewer, claim_id, policy_number, claim_status, state, incident_date, total_incurred,
    total_paid
FROM unnest(['insight_02', 'analyst_03', 'visitor_01']) AS viewers (viewer)
JOIN claims_per_user ON user_name = upper(viewer)
