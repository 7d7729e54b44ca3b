SELECT claim_id, c.policy_number, c.customer_id AS claimant_id, p.customer_id AS holder_id,
    p.policy_number IS NULL AS unknown_policy,
    NOT unknown_policy AND claimant_id <> holder_id AS not_holder,
    NOT unknown_policy AND incident_date NOT BETWEEN effective_date AND expiration_date - 1
        AS outside_term,
    fnol_datetime < incident_date AS notice_before_incident,
    total_paid > total_incurred AS overpaid
FROM claim_book c
LEFT JOIN policy_book p ON p.policy_number = c.policy_number
WHERE unknown_policy OR not_holder OR outside_term OR notice_before_incident OR overpaid
