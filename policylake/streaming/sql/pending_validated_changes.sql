WITH changed_policies AS (
    SELECT * EXCLUDE (source_file, load_timestamp) FROM stream_policies
    EXCEPT
    SELECT * EXCLUDE (source_file, load_timestamp) FROM policy_book
), changed_claims AS (
    SELECT * EXCLUDE (source_file, load_timestamp) FROM stream_claims
    EXCEPT
    SELECT * EXCLUDE (source_file, load_timestamp) FROM claim_book
)
SELECT 'policies' AS feed, policy_number AS business_key,
    if(b.annual_premium IS NULL, 'INSERT', 'UPDATE') AS change_type,
    (p.annual_premium - coalesce(b.annual_premium, 0))::DECIMAL(13, 2) AS amount_change,
    p.load_timestamp
FROM stream_policies p
SEMI JOIN changed_policies USING (policy_number)
LEFT JOIN policy_book b USING (policy_number)
UNION ALL
SELECT 'claims', claim_id,
    if(b.total_incurred IS NULL, 'INSERT', 'UPDATE'),
    (c.total_incurred - coalesce(b.total_incurred, 0))::DECIMAL(13, 2),
    c.load_timestamp
FROM stream_claims c
SEMI JOIN changed_claims USING (claim_id)
LEFT JOIN claim_book b USING (claim_id)
