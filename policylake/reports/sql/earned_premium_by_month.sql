WITH days AS (
    SELECT policy_number, upper(trim(policy_type, ' ')) AS policy_type, annual_premium,
        effective_date + unnest(range(least(expiration_date,
            DATE '2025-07-01') - effective_date))::INT AS day
    FROM policy_book
)
SELECT date_trunc('month', day)::DATE AS month_start, policy_type,
    count(DISTINCT policy_number) AS policies_in_force, count(*) AS exposure_days,
    (round(sum(annual_premium) * 100 / 365) / 100)::DECIMAL(22, 2) AS earned_premium
FROM days
GROUP BY ALL
