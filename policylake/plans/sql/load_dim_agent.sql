SELECT
    coalesce(p.agent_key, (SELECT coalesce(max(agent_key), 0) FROM prior_dim_agent)
        + row_number() OVER (PARTITION BY p.agent_key IS NULL ORDER BY a.agent_id)) AS agent_key,
    a.*,
    coalesce(p.created_at, TIMESTAMP '2026-03-01') AS created_at,
    TIMESTAMP '2026-03-01' AS updated_at
FROM book_agents a
LEFT JOIN prior_dim_agent p USING (agent_id)
UNION ALL
SELECT * FROM prior_dim_agent ANTI JOIN policy_book USING (agent_id)
