-- The fields of every raw claim document, still as text.
SELECT
    d.text ->> '$.claim_id' AS claim_id,
    d.text ->> '$.policy_number' AS policy_number,
    d.text ->> '$.customer_id' AS customer_id,
    d.text ->> '$.incident_date' AS incident_date,
    d.text ->> '$.fnol_datetime' AS fnol_datetime,
    d.text ->> '$.status' AS claim_status,
    d.text ->> '$.report_channel' AS report_channel,
    d.text ->> '$.total_incurred' AS total_incurred,
    d.text ->> '$.total_paid' AS total_paid,
    coalesce(d.text ->> '$.address.city', d.text ->> '$.structured_address.city') AS city,
    coalesce(d.text ->> '$.address.state', d.text ->> '$.structured_address.state') AS state,
    coalesce(d.text ->> '$.address.zip', d.text ->> '$.structured_address.zip') AS zip,
    d.text ->> '$.claim_type' AS claim_type,
    r.file_name AS source_file,
    r.load_timestamp
FROM claims_raw r
LEFT JOIN strict_documents d ON d.text = r.raw_data
