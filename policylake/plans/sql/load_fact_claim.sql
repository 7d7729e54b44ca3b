SELECT row_number() OVER (ORDER BY claim_id) AS claim_fact_key,
    claim_id, c.policy_number, k.customer_key, p.policy_key,
    k.customer_id AS linked_customer_id, p.policy_number AS linked_policy_number,
    claim_type, incident_date, fnol_datetime, claim_status, report_channel, city, state, zip,
    total_incurred, total_paid, total_incurred AS claim_severity,
    is_closed::INT AS closed_claim_flag,
    source_file, load_timestamp
FROM book_claims c
LEFT JOIN assign_surrogate_keys k ON k.customer_id = c.customer_id
LEFT JOIN (
    SELECT policy_number, row_number() OVER (ORDER BY policy_number) AS policy_key FROM policy_book
) p ON p.policy_number = c.policy_number
