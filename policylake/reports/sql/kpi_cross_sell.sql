SELECT agency_region, count(*) AS total_customers,
    count(*) FILTER (list_has_all(lines, ['AUTO', 'HOME'])) AS auto_home_cross_sell_customers,
    (round(10000 * auto_home_cross_sell_customers / total_customers) / 100)::DECIMAL(5, 2)
        AS auto_home_cross_sell_pct
FROM (SELECT agency_region, customer_id, list(policy_type) AS lines FROM sold_policies GROUP BY ALL)
GROUP BY agency_region
