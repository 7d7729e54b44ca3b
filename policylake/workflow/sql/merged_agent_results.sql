-- Each agent's contact-data quality and claims, after all raw rows are merged into the books.
WITH policies AS (
    SELECT p.*, count(c.claim_id) AS claims, coalesce(sum(c.total_incurred), 0) AS cost
    FROM load_policies p
    LEFT JOIN load_claims c ON c.policy_number = p.policy_number
    WHERE p.agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id,
    trim(last(agency_name ORDER BY load_timestamp, policy_number), ' ') AS agency_name,
    upper(trim(last(agency_region ORDER BY load_timestamp, policy_number), ' ')) AS agency_region,
    count(*) AS total_policies,
    count(*) FILTER (
        (trim(email, ' ') <> '' AND trim(phone, ' ') <> '' AND trim(zip, ' ') <> '') IS NOT TRUE
    ) AS invalid_policies,
    (round(10000 * invalid_policies / total_policies) / 100)::DECIMAL(5, 2) AS invalid_policy_pct,
    sum(claims)::BIGINT AS claim_count,
    sum(cost)::DECIMAL(22, 2) AS total_incurred
FROM policies
GROUP BY agent_id
