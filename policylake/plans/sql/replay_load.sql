WITH sizes (table_name, row_count, restamped_rows) AS (
    SELECT 'policies', count(*), 0 FROM load_policies
    UNION ALL SELECT 'claims', count(*), 0 FROM load_claims
    UNION ALL SELECT 'dim_policy', count(*), count(*) FROM load_policies
    UNION ALL SELECT 'fact_policy', count(agent_id), 0 FROM load_policies
    UNION ALL SELECT 'fact_claim', count(*), 0 FROM load_claims
    UNION ALL
    SELECT 'dim_customer', count(DISTINCT customer_id), count(DISTINCT p.customer_id)
    FROM load_policies p FULL JOIN prior_dim_customer USING (customer_id)
    UNION ALL
    SELECT 'dim_agent', count(DISTINCT agent_id), count(DISTINCT p.agent_id)
    FROM load_policies p FULL JOIN prior_dim_agent USING (agent_id)
)
SELECT table_name, row_count AS rows_before, row_count AS rows_after, 0::BIGINT AS changed_rows,
    restamped_rows
FROM sizes
