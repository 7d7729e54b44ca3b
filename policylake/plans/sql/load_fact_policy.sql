SELECT policy_key AS policy_fact_key,
    policy_number, customer_key, agent_key, policy_key, customer_id, agent_id,
    annual_premium, effective_date, expiration_date,
    (upper(trim(policy_status, ' ')) IS NOT DISTINCT FROM 'ACTIVE')::INT AS active_flag,
    ((trim(email, ' ') <> '' AND trim(phone, ' ') <> '' AND trim(zip, ' ') <> '') IS NOT TRUE)::INT
        AS invalid_contact_flag,
    (annual_premium NOT BETWEEN 0 AND 100000)::INT AS premium_anomaly_flag,
    (expiration_date <= effective_date)::INT AS invalid_term_flag,
    source_file, load_timestamp
FROM (SELECT *, row_number() OVER (ORDER BY policy_number) AS policy_key FROM policy_book)
JOIN assign_surrogate_keys USING (customer_id)
JOIN load_dim_agent USING (agent_id)
