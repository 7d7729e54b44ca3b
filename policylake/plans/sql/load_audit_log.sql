WITH verdicts (feed, load_timestamp, source_file, is_accepted) AS (
    SELECT 'policies', load_timestamp, source_file, failed_rules = '' FROM judged_policies
    UNION ALL
    SELECT 'claims', load_timestamp, source_file,
        failed_rules = '' AND known_since <= load_timestamp
    FROM judged_claims
), loads AS (
    SELECT feed, load_timestamp, count(DISTINCT source_file) AS files, count(*) AS rows_read,
        count(*) FILTER (NOT is_accepted) AS rejected_rows
    FROM verdicts
    GROUP BY ALL
), changes AS (
    SELECT 'policies' AS feed, load_timestamp, change_type FROM policy_change_feed
    UNION ALL
    SELECT 'claims', load_timestamp, change_type FROM claim_change_feed
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY load_timestamp) AS batch_id,
    load_timestamp, files, rows_read, rejected_rows,
    rows_read - rejected_rows - count(change_type) AS superseded_rows,
    count(*) FILTER (change_type = 'INSERT') AS inserted_rows,
    count(*) FILTER (change_type = 'UPDATE') AS updated_rows
FROM loads
LEFT JOIN changes USING (feed, load_timestamp)
GROUP BY feed, load_timestamp, files, rows_read, rejected_rows
