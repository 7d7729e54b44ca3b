SELECT claim_id, state, total_incurred,
    row_number() OVER (PARTITION BY state ORDER BY sha256(claim_id))::INT AS draw_no,
    count(*) OVER (PARTITION BY state) AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM book_claims
WHERE is_closed
QUALIFY draw_no <= 20
