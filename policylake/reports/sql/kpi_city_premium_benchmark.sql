-- Sums are in cents, and the gap between the two means is a fraction over n * state_n.
WITH cities AS (
    SELECT state, city, count(*) AS n, (sum(annual_premium) * 100)::HUGEINT AS cents,
        sum(n) OVER (PARTITION BY state) AS state_n,
        sum(cents) OVER (PARTITION BY state) AS state_cents
    FROM sold_policies
    WHERE state IS NOT NULL
    GROUP BY state, city
)
SELECT state, city,
    (round(cents / n) / 100)::DECIMAL(12, 2) AS city_avg_premium,
    (round(state_cents / state_n) / 100)::DECIMAL(12, 2) AS state_avg_premium,
    (round(gap / (n * state_n)) / 100)::DECIMAL(13, 2) AS premium_diff_from_state_avg,
    ['BELOW', 'EQUAL', 'ABOVE'][sign(gap) + 2] || '_STATE_AVG' AS comparison_to_state_avg
FROM (SELECT *, cents * state_n - state_cents * n AS gap FROM cities)
