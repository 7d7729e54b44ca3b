WITH arrived AS (
    SELECT *, rank() OVER (PARTITION BY source ORDER BY load_timestamp DESC, file_name DESC) = 1
        AS is_last
    FROM (
        SELECT 'policies' AS source, file_name, load_timestamp FROM policies_raw
        UNION ALL SELECT 'claims', file_name, load_timestamp FROM claims_raw
    )
), seen AS (
    SELECT *, check_no < if(is_last, 5, if(feed = 'policies', 2, 3)) AND source IS NOT NULL
        AS is_pending
    FROM unnest(['policies', 'claims']) AS feeds (feed)
    CROSS JOIN range(1, 6) AS checks (check_no)
    LEFT JOIN arrived ON source = feed AND check_no >= if(is_last, 4, 1)
)
SELECT feed, check_no::INT AS check_no, bool_or(is_pending) AS has_data,
    count(*) FILTER (is_pending) AS pending_rows,
    count(DISTINCT file_name) FILTER (is_pending) AS pending_files,
    min(load_timestamp) FILTER (is_pending) AS oldest_pending,
    count(source) FILTER (NOT is_pending) AS consumed_rows
FROM seen
GROUP BY feed, check_no
