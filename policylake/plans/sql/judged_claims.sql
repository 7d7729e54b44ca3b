-- Every typed claim row with the rules that it fails, whenever its policy became known.
SELECT c.*, a.known_since, concat_ws(',',
    if(c.claim_id IS NULL OR c.policy_number IS NULL OR c.customer_id IS NULL, 'required', NULL),
    if(a.policy_number IS NULL, 'policy', NULL),
    if(c.incident_date IS NULL OR c.fnol_datetime IS NULL, 'dates', NULL),
    if(c.total_incurred >= 0 AND c.total_paid >= 0, NULL, 'amounts')
) AS failed_rules
FROM shred_claims c
LEFT JOIN policy_arrivals a ON a.policy_number = c.policy_number
