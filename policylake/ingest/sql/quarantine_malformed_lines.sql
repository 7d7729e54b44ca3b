SELECT 'policies' AS feed, file_name, line_no, line_text, reason
FROM judged_policy_lines
WHERE reason IS NOT NULL
UNION ALL
SELECT 'claims', file_name, line_no, line_text, 'BAD_JSON'
FROM claim_stage
ANTI JOIN strict_documents ON text = line_text
WHERE trim(line_text, ' ') <> ''
