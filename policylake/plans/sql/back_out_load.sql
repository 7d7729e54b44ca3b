WITH all_policy_rows AS (SELECT * FROM policies_raw),
all_claim_rows AS (SELECT * FROM claims_raw),
kept_policies AS (
    WITH policies_raw AS (SELECT * FROM all_policy_rows WHERE load_timestamp::DATE <> '2026-01-20')
    SELECT * FROM {{load_policies}}
), kept_claims AS (
    WITH policies_raw AS (SELECT * FROM all_policy_rows WHERE load_timestamp::DATE <> '2026-01-20'),
    claims_raw AS (SELECT * FROM all_claim_rows WHERE load_timestamp::DATE <> '2026-01-20')
    SELECT * FROM {{load_claims}}
)
SELECT 'policies' AS table_name, policy_number AS natural_key,
    if(kept.source_file IS NULL, 'REMOVED', 'RESTORED') AS action,
    gone.annual_premium AS withdrawn_amount, kept.annual_premium AS amount,
    kept.source_file, kept.load_timestamp
FROM (SELECT * FROM load_policies EXCEPT SELECT * FROM kept_policies) AS gone
LEFT JOIN kept_policies AS kept USING (policy_number)
UNION ALL
SELECT 'claims', claim_id, if(kept.source_file IS NULL, 'REMOVED', 'RESTORED'),
    gone.total_incurred, kept.total_incurred, kept.source_file, kept.load_timestamp
FROM (SELECT * FROM load_claims EXCEPT SELECT * FROM kept_claims) AS gone
LEFT JOIN kept_claims AS kept USING (claim_id)
