WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 7 DAY, load_timestamp, TIMESTAMP '2025-01-02')
        - to_days(unnest([0, 7, 14, 21])) AS window_start
    FROM judged_policies
)
SELECT window_start, window_start + INTERVAL 28 DAY AS window_end,
    upper(trim(agency_region, ' ')) AS agency_region,
    count(*) AS rows_read, count(*) FILTER (failed_rules <> '') AS rejected_rows,
    (round(10000 * rejected_rows / rows_read) / 100)::DECIMAL(5, 2) AS reject_pct
FROM windowed
GROUP BY 1, 2, 3
