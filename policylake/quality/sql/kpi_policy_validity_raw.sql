WITH checked AS (
    SELECT upper(trim(state, ' ')) AS state, annual_premium,
        annual_premium NOT BETWEEN 0 AND 100000 AS is_anomaly,
        (effective_date < expiration_date) IS NOT TRUE AS has_bad_term
    FROM last_delivered_policies
)
SELECT state, count(*) AS total_policies, count(*) FILTER (is_anomaly) AS premium_anomaly_count,
    count(*) - count(annual_premium) AS unreadable_premium_count,
    count(*) FILTER (has_bad_term) AS invalid_term_count,
    count(*) FILTER (is_anomaly OR has_bad_term) AS invalid_policy_count,
    (round(10000 * invalid_policy_count / total_policies) / 100)::DECIMAL(5, 2)
        AS invalid_policy_pct
FROM checked
GROUP BY state
