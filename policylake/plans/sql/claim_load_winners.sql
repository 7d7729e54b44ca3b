-- The newest row of each claim in each load, among the valid ones whose policy was known by then.
SELECT DISTINCT ON (claim_id, load_timestamp) * EXCLUDE (known_since, failed_rules)
FROM judged_claims
WHERE failed_rules = '' AND known_since <= load_timestamp
ORDER BY source_file DESC, COLUMNS(*) DESC NULLS LAST
