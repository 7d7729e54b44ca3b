SELECT state, count(*) AS total_policies,
    count(*) FILTER (premium_anomaly_flag = 1) AS premium_anomaly_count,
    count(*) FILTER (invalid_term_flag = 1) AS invalid_term_count,
    count(*) FILTER (premium_anomaly_flag + invalid_term_flag > 0) AS invalid_policy_count,
    (round(10000 * invalid_policy_count / total_policies) / 100)::DECIMAL(5, 2)
        AS invalid_policy_pct
FROM sold_policies
GROUP BY state
