SELECT file_name, count(raw_data) AS landed_rows, count(reason) AS malformed_lines,
    count(DISTINCT claim_id) AS distinct_claims
FROM (
    SELECT * FROM land_claim_files
    UNION ALL BY NAME
    SELECT * FROM quarantine_malformed_lines WHERE feed = 'claims'
)
GROUP BY file_name
