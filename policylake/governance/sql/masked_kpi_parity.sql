SELECT c.viewer, c.state, count(*) AS total_policies,
    (round(10000 * sum(premium_anomaly_flag | invalid_term_flag) / total_policies) / 100)
        ::DECIMAL(5, 2) AS invalid_policy_pct,
    (round(sum(annual_premium) * 100 / count(*)) / 100)::DECIMAL(12, 2) AS avg_premium,
    count(*) - count(c.email) AS policies_without_email,
    count(*) FILTER (c.email = '***MASKED***') AS masked_email_policies
FROM load_fact_policy
JOIN secure_dim_customer c USING (customer_id)
GROUP BY c.viewer, c.state
