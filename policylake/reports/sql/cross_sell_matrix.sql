WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS holders,
        count(DISTINCT customer_id) OVER () AS everyone
    FROM (SELECT DISTINCT customer_id, upper(trim(policy_type, ' ')) AS line FROM policy_book)
    WHERE line IS NOT NULL
)
SELECT a.line AS held_type, b.line AS other_type, a.holders, count(*) AS both_holders,
    (round(10000 * both_holders / a.holders) / 100)::DECIMAL(5, 2) AS cross_sell_pct,
    (both_holders / a.holders) / (b.holders / b.everyone) AS lift
FROM held a
JOIN held b ON b.customer_id = a.customer_id AND b.line <> a.line
GROUP BY a.line, b.line, a.holders, b.holders, b.everyone
