SELECT ['REGION_TYPE', 'REGION', 'TYPE', 'TOTAL'][grouping(agency_region, policy_type) + 1]
    AS level,
    agency_region, policy_type, count(*) AS policy_count,
    sum(annual_premium)::DECIMAL(22, 2) AS premium,
    sum(claims)::BIGINT AS claim_count, sum(cost)::DECIMAL(22, 2) AS incurred,
    (round(incurred * 1000000 / nullif(premium * 100, 0)) / 100)::DECIMAL(22, 2) AS loss_ratio_pct
FROM sold_policies_with_claims
GROUP BY CUBE (agency_region, policy_type)
HAVING policy_count > 0
