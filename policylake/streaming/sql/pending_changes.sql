SELECT feed, count(file_name) > 0 AS has_data, count(file_name) AS pending_rows,
    count(DISTINCT file_name) AS pending_files, count(DISTINCT load_timestamp) AS pending_loads,
    min(load_timestamp) AS oldest_pending, max(load_timestamp) AS newest_pending
FROM unnest(['policies', 'claims']) AS feeds (feed)
LEFT JOIN (
    SELECT 'policies' AS source, file_name, load_timestamp FROM policies_raw
    UNION ALL SELECT 'claims', file_name, load_timestamp FROM claims_raw
) ON source = feed AND load_timestamp > TIMESTAMP '2026-01-01'
GROUP BY feed
