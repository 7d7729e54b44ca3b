-- The newest valid row of each policy in each load.
SELECT DISTINCT ON (policy_number, load_timestamp) *
FROM valid_policies
ORDER BY source_file DESC, COLUMNS(*) DESC NULLS LAST
