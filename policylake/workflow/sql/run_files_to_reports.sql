WITH all_policy_rows AS (
    SELECT * FROM policies_raw UNION ALL SELECT * FROM land_policy_files
), all_claim_rows AS (
    SELECT * FROM claims_raw UNION ALL SELECT raw_data, file_name, load_timestamp
    FROM land_claim_files
)
SELECT * FROM (
    WITH policies_raw AS (FROM all_policy_rows), claims_raw AS (FROM all_claim_rows)
    SELECT * FROM {{merged_agent_results}}
)
