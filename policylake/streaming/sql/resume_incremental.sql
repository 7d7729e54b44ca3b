WITH runs (run_no, since, until) AS (VALUES
    (1, TIMESTAMP '-infinity', TIMESTAMP '2025-11-01'),
    (2, TIMESTAMP '2025-11-01', TIMESTAMP 'infinity'),
    (3, TIMESTAMP 'infinity', TIMESTAMP 'infinity')
), arrived AS (
    SELECT 'policies' AS feed, load_timestamp FROM policies_raw
    UNION ALL SELECT 'claims', load_timestamp FROM claims_raw
), written (feed, id, amount, load_timestamp) AS (
    SELECT 'policies', policy_number, annual_premium, TIMESTAMP '-infinity' FROM policy_book
    UNION ALL SELECT 'policies', policy_number, annual_premium, load_timestamp
        FROM policy_load_winners
    UNION ALL SELECT 'claims', claim_id, total_incurred, TIMESTAMP '-infinity' FROM claim_book
    UNION ALL SELECT 'claims', claim_id, total_incurred, load_timestamp FROM claim_load_winners
), stored AS (
    SELECT r.*, w.id, arg_max(w.amount, w.load_timestamp) AS amount
    FROM (SELECT *, unnest(['policies', 'claims']) AS feed FROM runs) r
    LEFT JOIN written w ON w.feed = r.feed AND w.load_timestamp < r.until
    GROUP BY ALL
), totals AS (
    SELECT feed, run_no, since, until, count(id) AS table_rows,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
    FROM stored
    GROUP BY ALL
)
SELECT t.feed, run_no, count(a.feed) AS rows_read, table_rows, amount_total
FROM totals t
LEFT JOIN arrived a ON a.feed = t.feed AND a.load_timestamp >= since AND a.load_timestamp < until
GROUP BY ALL
