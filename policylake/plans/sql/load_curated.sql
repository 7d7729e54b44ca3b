WITH stored (table_name, existed, matched, unlinked, amount) AS (
    SELECT 'dim_customer', NOT is_new, customer_id IN (SELECT customer_id FROM policy_book), false,
        NULL
    FROM assign_surrogate_keys
    UNION ALL
    SELECT 'dim_agent', agent_id IN (SELECT agent_id FROM prior_dim_agent),
        agent_id IN (SELECT agent_id FROM book_agents), false, NULL
    FROM load_dim_agent
    UNION ALL
    SELECT 'dim_policy', false, true, false, NULL FROM policy_book
    UNION ALL
    SELECT 'fact_policy', false, true, false, annual_premium FROM load_fact_policy
    UNION ALL
    SELECT 'fact_claim', false, true, customer_key IS NULL OR policy_key IS NULL, total_incurred
    FROM load_fact_claim
)
SELECT table_name,
    count(*) FILTER (NOT existed) AS inserted_rows,
    count(*) FILTER (existed AND matched) AS updated_rows,
    count(existed) AS row_count,
    count(existed) AS distinct_keys,
    count(*) FILTER (unlinked) AS unlinked_rows,
    sum(amount)::DECIMAL(22, 2) AS amount_total
FROM unnest(['dim_customer', 'dim_agent', 'dim_policy', 'fact_policy', 'fact_claim'])
    AS t (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
