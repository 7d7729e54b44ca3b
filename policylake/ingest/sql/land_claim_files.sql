SELECT d.text AS raw_data, d.claim_id, d.policy_number, d.claim_status,
    s.file_name, TIMESTAMP '2026-03-01' AS load_timestamp
FROM claim_stage s
JOIN (
    SELECT text, text ->> '$.claim_id' AS claim_id, text ->> '$.policy_number' AS policy_number,
        text ->> '$.status' AS claim_status
    FROM strict_documents
) d ON d.text = s.line_text
