SELECT claim_id, policy_number, incident_date, total_incurred,
    first_value(claim_id) OVER (loss ORDER BY fnol_datetime, claim_id) AS original_claim_id,
    count(*) OVER loss AS claims_in_loss
FROM book_claims
WINDOW loss AS (PARTITION BY policy_number, incident_date, claim_type)
QUALIFY claim_id <> original_claim_id
