WITH ended AS (
    SELECT *, greatest(effective_date, day) AS ended_on
    FROM policy_book
    JOIN (SELECT policy_number, min(cancellation_date) AS day FROM policy_cancellations GROUP BY ALL)
        USING (policy_number)
    WHERE day IS NOT NULL
)
SELECT date_trunc('month', ended_on)::DATE AS month_start,
    upper(trim(policy_type, ' ')) AS policy_type,
    count(*) AS cancelled_policies,
    count(*) FILTER (day <= effective_date) AS flat_cancellations,
    count(*) FILTER (upper(trim(policy_status, ' ')) = 'ACTIVE') AS still_marked_active,
    round(sum(annual_premium * (expiration_date - ended_on)) / 365, 2)::DECIMAL(22, 2)
        AS unearned_premium
FROM ended
WHERE ended_on < expiration_date
GROUP BY 1, 2
