SELECT *, quantile_disc(annual_premium, 0.5) OVER peers AS median_premium,
    count(*) OVER peers AS peer_count,
    CASE WHEN annual_premium > 5 * median_premium THEN 'HIGH'
        WHEN 5 * annual_premium < median_premium THEN 'LOW' END
        AS direction
FROM (
    SELECT policy_number, upper(trim(policy_type, ' ')) AS policy_type,
        upper(trim(state, ' ')) AS state,
        annual_premium
    FROM policy_book
)
WINDOW peers AS (PARTITION BY policy_type, state)
QUALIFY peer_count >= 5 AND direction IS NOT NULL
