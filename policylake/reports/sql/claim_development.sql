WITH candidates AS (
    SELECT *, unnest(generate_series(DATE '2025-07-01', DATE '2026-02-01', INTERVAL 1 MONTH))
        AS valued_at
    FROM (SELECT *, false AS is_raw FROM claim_book UNION ALL SELECT *, true FROM valid_claims)
), states AS (
    SELECT DISTINCT ON (claim_id, valued_at) *
    FROM candidates
    WHERE NOT is_raw OR load_timestamp < valued_at
    ORDER BY is_raw DESC, load_timestamp DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT valued_at::DATE AS valuation_date,
    date_trunc('quarter', incident_date)::DATE AS incident_quarter,
    count(*) AS claim_count,
    count(*) FILTER (upper(trim(claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID'))
        AS closed_claims,
    sum(total_incurred)::DECIMAL(22, 2) AS incurred, sum(total_paid)::DECIMAL(22, 2) AS paid
FROM states
GROUP BY ALL
