SELECT customer_id,
    count(annual_premium) AS policy_count,
    count(*) FILTER (upper(trim(policy_status, ' ')) = 'ACTIVE') AS active_policies,
    coalesce(sum(annual_premium) FILTER (upper(trim(policy_status, ' ')) = 'ACTIVE'),
    0)::DECIMAL(22, 2)
        AS active_premium,
    count(DISTINCT upper(trim(policy_type, ' '))) AS lines_held,
    min(effective_date) AS first_policy_date,
    count(claim_id) AS claim_count,
    count(*) FILTER (is_closed) AS closed_claims,
    coalesce(sum(total_incurred), 0)::DECIMAL(22, 2) AS total_incurred,
    coalesce(sum(total_paid), 0)::DECIMAL(22, 2) AS total_paid,
    max(incident_date) AS last_incident_date
FROM (SELECT * FROM policy_book UNION ALL BY NAME SELECT * FROM book_claims)
GROUP BY customer_id
