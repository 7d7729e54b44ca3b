WITH policies AS (
    SELECT DISTINCT ON (step, policy_number) *,
        if(load_timestamp = (SELECT min(load_timestamp) FROM policies_raw), 1, 2) AS step
    FROM policy_load_winners
    ORDER BY load_timestamp DESC
), claims AS (
    SELECT DISTINCT ON (step, claim_id) *
    FROM (
        SELECT *, if(load_timestamp = (SELECT min(load_timestamp) FROM claims_raw), 1, 2) AS step
        FROM valid_claims
    ) c
    SEMI JOIN policies p ON p.policy_number = c.policy_number AND p.step <= c.step
    ORDER BY load_timestamp DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
), written (table_name, step, id, amount) AS (
    SELECT 'policies', step, policy_number, annual_premium FROM policies
    UNION ALL SELECT 'claims', step, claim_id, total_incurred FROM claims
    UNION ALL SELECT 'dim_customer', step, customer_id, NULL FROM policies
    UNION ALL SELECT 'dim_agent', step, agent_id, NULL FROM policies WHERE agent_id IS NOT NULL
    UNION ALL SELECT 'dim_policy', step, policy_number, NULL FROM policies
    UNION ALL SELECT 'fact_policy', step, policy_number, annual_premium FROM policies
        WHERE agent_id IS NOT NULL
    UNION ALL SELECT 'fact_claim', step, claim_id, total_incurred FROM claims
), cells AS (
    SELECT phase, step, unnest([
        'policies', 'claims', 'dim_customer', 'dim_agent', 'dim_policy', 'fact_policy', 'fact_claim'
    ]) AS table_name
    FROM (VALUES ('master', 1), ('increment', 2)) AS phases (phase, step)
), stored AS (
    SELECT c.phase, c.table_name, w.id, min(w.step) = c.step AS is_new,
        arg_max(w.amount, w.step) AS amount
    FROM cells c
    LEFT JOIN written w ON w.table_name = c.table_name AND w.step <= c.step
    GROUP BY c.phase, c.step, c.table_name, w.id
)
SELECT phase, table_name, count(id) AS row_count, count(*) FILTER (is_new) AS inserted_rows,
    sum(amount)::DECIMAL(22, 2) AS amount_total
FROM stored
GROUP BY ALL
