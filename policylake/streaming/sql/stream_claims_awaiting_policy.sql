WITH pairs AS (
    SELECT claim_id, policy_number, min(load_timestamp) AS claim_seen_at
    FROM claim_texts
    ANTI JOIN policy_book USING (policy_number)
    WHERE claim_id IS NOT NULL AND policy_number IS NOT NULL
    GROUP BY ALL
)
SELECT pairs.*,
    CASE
        WHEN known_since <= claim_seen_at THEN 'ON_TIME'
        WHEN known_since <= claim_seen_at + INTERVAL 336 HOUR THEN 'WAITED'
        ELSE 'UNMATCHED'
    END AS outcome,
    if(outcome = 'UNMATCHED', NULL, greatest(claim_seen_at, known_since)) AS matched_at
FROM pairs
LEFT JOIN policy_arrivals USING (policy_number)
