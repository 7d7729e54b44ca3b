WITH verdicts AS (
    SELECT 'policies' AS feed, load_timestamp, failed_rules,
        unnest(['required', 'email', 'ssn', 'premium', 'term']) AS rule
    FROM judged_policies
    UNION ALL
    SELECT 'claims', load_timestamp, failed_rules,
        unnest(['required', 'policy', 'dates', 'amounts'])
    FROM judged_claims
)
SELECT feed, date_trunc('month', load_timestamp)::DATE AS load_month, rule, count(*) AS rows_read,
    count(*) FILTER (list_contains(string_split(failed_rules, ','), rule)) AS failing_rows,
    count(*) FILTER (failed_rules = rule) AS sole_cause_rows,
    ((20000 * failing_rows + rows_read) // (2 * rows_read) * 0.01)::DECIMAL(5, 2) AS failing_pct
FROM verdicts
GROUP BY feed, load_month, rule
HAVING failing_rows > 0
