SELECT * FROM (VALUES
    ('raw', 'policies_raw', (SELECT count(*) FROM policies_raw)),
    ('raw', 'claims_raw', (SELECT count(*) FROM claims_raw)),
    ('validated', 'policies', (SELECT count(*) FROM policy_book)),
    ('validated', 'claims', (SELECT count(*) FROM claim_book)),
    ('curated', 'dim_customer', (SELECT count(*) FROM prior_dim_customer)),
    ('curated', 'dim_agent', (SELECT count(*) FROM prior_dim_agent)),
    ('curated', 'dim_policy', 0),
    ('curated', 'fact_policy', 0),
    ('curated', 'fact_claim', 0),
    ('security', 'user_region_map', (SELECT count(*) FROM user_region_map))
) AS t (layer, table_name, row_count)
