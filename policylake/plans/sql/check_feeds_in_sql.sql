SELECT 'policies' AS feed, source_file AS file_name, count(*) AS rows_read,
    count(*) FILTER (failed_rules = '') AS valid_rows
FROM judged_policies
GROUP BY ALL
UNION ALL
SELECT 'claims', source_file, count(*),
    count(*) FILTER (failed_rules = '' AND policy_number IN (SELECT policy_number FROM policy_book))
FROM judged_claims
GROUP BY source_file
