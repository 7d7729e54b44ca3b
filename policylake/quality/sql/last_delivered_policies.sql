-- Each policy's newest raw row, valid or not.
SELECT DISTINCT ON (policy_number) *
FROM type_policies
WHERE policy_number IS NOT NULL
ORDER BY load_timestamp DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
