SELECT agent_id, agency_region, count(*) AS total_policies,
    (round(10000 * sum(invalid_contact_flag) / total_policies) / 100)::DECIMAL(5, 2)
        AS invalid_policy_pct,
    count(DISTINCT customer_id) AS customers, sum(annual_premium)::DECIMAL(22, 2) AS premium,
    sum(claims)::BIGINT AS claim_count, sum(cost)::DECIMAL(22, 2) AS incurred,
    rank() OVER (PARTITION BY agency_region ORDER BY premium DESC)::INT AS premium_rank
FROM sold_policies_with_claims
GROUP BY agent_id, agency_region
