-- Every covered day is listed. Along a run of days, a day minus its rank stays the same.
WITH days AS (
    SELECT customer_id, upper(trim(policy_type, ' ')) AS policy_type, policy_number,
        effective_date + unnest(range(expiration_date - effective_date))::INT AS day
    FROM policy_book
), runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY customer_id, policy_type ORDER BY day)::INT
        AS run
    FROM days
)
SELECT customer_id, policy_type, min(day) AS spell_start, max(day) + 1 AS spell_end,
    count(DISTINCT policy_number) AS policy_count,
    (spell_start - lag(spell_end) OVER (PARTITION BY customer_id, policy_type ORDER BY run))::INT
        AS lapse_days
FROM runs
GROUP BY customer_id, policy_type, run
