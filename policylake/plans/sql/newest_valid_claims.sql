SELECT DISTINCT ON (claim_id) *
FROM valid_claims
ORDER BY load_timestamp DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
