WITH versions AS (
    SELECT policy_number, source_file, load_timestamp,
        to_json(row(*COLUMNS(* EXCLUDE (source_file, load_timestamp)))) AS fields
    FROM valid_policies
)
SELECT w.policy_number, w.customer_id, w.annual_premium, w.policy_status, w.source_file,
    w.load_timestamp,
    count(*) AS rows_received, count(DISTINCT v.fields) AS distinct_versions,
    count(DISTINCT v.fields)
        FILTER (v.source_file = w.source_file AND v.load_timestamp = w.load_timestamp) > 1
        AS had_tie
FROM load_policies w
JOIN versions v ON v.policy_number = w.policy_number
GROUP BY ALL
