-- The book's agents, cleaned, as their newest policy has them.
SELECT DISTINCT ON (agent_id)
    agent_id, trim(agency_name, ' ') AS agency_name,
    upper(trim(agency_region, ' ')) AS agency_region
FROM policy_book
WHERE agent_id IS NOT NULL
ORDER BY load_timestamp DESC, policy_number DESC
