SELECT agent_id, agency_name, agency_region, count(*) AS total_policies,
    count(*) FILTER (invalid_contact_flag = 1) AS invalid_policies,
    (round(10000 * invalid_policies / total_policies) / 100)::DECIMAL(5, 2) AS invalid_policy_pct
FROM sold_policies
GROUP BY 1, 2, 3
