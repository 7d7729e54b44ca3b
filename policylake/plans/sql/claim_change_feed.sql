SELECT claim_id, load_timestamp, if(row_number() OVER life = 1, 'INSERT', 'UPDATE') AS change_type,
    claim_status, lag(claim_status) OVER life AS old_claim_status,
    (total_incurred - lag(total_incurred, 1, 0) OVER life)::DECIMAL(13, 2) AS incurred_change,
    (total_paid - lag(total_paid, 1, 0) OVER life)::DECIMAL(13, 2) AS paid_change
FROM (SELECT *, false AS is_raw FROM claim_book UNION ALL SELECT *, true FROM claim_load_winners)
WINDOW life AS (PARTITION BY claim_id ORDER BY is_raw, load_timestamp)
QUALIFY is_raw
