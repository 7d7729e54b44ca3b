SELECT * FROM newest_valid_claims
UNION ALL
SELECT * FROM claim_book ANTI JOIN valid_claims USING (claim_id)
