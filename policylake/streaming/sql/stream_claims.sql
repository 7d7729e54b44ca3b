SELECT * FROM claim_load_winners
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY claim_id)
UNION ALL
SELECT * FROM claim_book ANTI JOIN claim_load_winners USING (claim_id)
