SELECT claim_id, policy_number, source_file AS file_name, load_timestamp,
    failed_rules = '' AS is_valid, failed_rules
FROM judged_claims
