-- The staged policy data lines, with their file's column names and what is wrong with them.
SELECT l.*, [lower(name) FOR name IN h.fields] AS names, CASE
    WHEN h.file_name IS NULL THEN 'NO_HEADER'
    WHEN l.is_unclosed THEN 'UNCLOSED_QUOTE'
    WHEN len(l.fields) <> len(h.fields) THEN 'FIELD_COUNT'
END AS reason
FROM split_policy_lines l
LEFT JOIN split_policy_lines h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no <> 1
