SELECT *, min(batch_id) OVER same_content AS first_batch_id, count(*) OVER same_content AS copies
FROM (
    SELECT policy_number, file_name, load_timestamp,
        dense_rank() OVER (ORDER BY load_timestamp) AS batch_id,
        sha256(to_json([*COLUMNS(* EXCLUDE (file_name, load_timestamp))])::VARCHAR) AS record_hash
    FROM policies_raw
)
WINDOW same_content AS (PARTITION BY record_hash)
