SELECT claim_id, policy_number, source_file AS file_name, load_timestamp,
    known_since AS policy_known_at,
    CASE
        WHEN known_since IS NULL THEN 'WAITING'
        WHEN load_timestamp < (SELECT max(v.load_timestamp) FROM valid_claims v
            WHERE v.claim_id = o.claim_id)
            THEN 'SUPERSEDED'
        ELSE 'RECOVERED'
    END AS outcome
FROM judged_claims o
WHERE failed_rules = 'policy' OR (failed_rules = '' AND known_since > load_timestamp)
