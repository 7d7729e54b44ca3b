-- Amounts are summed and divided as whole hundredths, so that halves are exact.
WITH lines AS (
    SELECT *, upper(trim(policy_type, ' ')) AS line,
        least(expiration_date, DATE '2025-07-01') - effective_date AS earned_days
    FROM policy_book
), entries AS (
    SELECT line, effective_date + unnest(range(earned_days))::INT AS day, annual_premium
    FROM lines
    UNION ALL BY NAME
    SELECT line, incident_date AS day, total_incurred
    FROM claim_book JOIN lines USING (policy_number)
    WHERE incident_date < DATE '2025-07-01'
), years AS (
    SELECT year(day)::INT AS accident_year, line AS policy_type,
        round(count(annual_premium) * 100 / 365) AS exposure,
        round(coalesce(sum(annual_premium), 0) * 100 / 365) AS earned,
        count(total_incurred) AS claim_count,
        coalesce(sum(total_incurred), 0)::DECIMAL(22, 2) AS incurred
    FROM entries
    GROUP BY ALL
)
SELECT accident_year, policy_type,
    (exposure / 100)::DECIMAL(22, 2) AS exposure_years,
    (earned / 100)::DECIMAL(22, 2) AS earned_premium,
    claim_count, incurred,
    (round(claim_count * 1000000 / nullif(exposure, 0)) / 100)::DECIMAL(22, 2)
        AS claim_frequency_pct,
    (round(incurred * 100 / nullif(claim_count, 0)) / 100)::DECIMAL(12, 2) AS avg_severity,
    (round(incurred * 1000000 / nullif(earned, 0)) / 100)::DECIMAL(22, 2) AS loss_ratio_pct
FROM years
