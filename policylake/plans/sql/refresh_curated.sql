WITH earlier AS (SELECT * FROM policy_book WHERE agent_id IS NOT NULL),
later AS (SELECT * FROM load_policies WHERE agent_id IS NOT NULL),
facts AS (
    SELECT *, if(policy_number IN (SELECT policy_number FROM earlier), 'UPDATED', 'INSERTED')
        AS outcome
    FROM later
    UNION ALL
    SELECT *, 'KEPT' FROM earlier ANTI JOIN later USING (policy_number)
)
SELECT policy_key AS policy_fact_key,
    policy_number, outcome, customer_id, agent_id, annual_premium, effective_date, expiration_date,
    (upper(trim(policy_status, ' ')) IS NOT DISTINCT FROM 'ACTIVE')::INT AS active_flag,
    ((trim(email, ' ') <> '' AND trim(phone, ' ') <> '' AND trim(zip, ' ') <> '') IS NOT TRUE)::INT
        AS invalid_contact_flag,
    (annual_premium NOT BETWEEN 0 AND 100000)::INT AS premium_anomaly_flag,
    (expiration_date <= effective_date)::INT AS invalid_term_flag,
    source_file, load_timestamp
FROM facts
JOIN (SELECT policy_number, policy_key FROM load_dim_policy) USING (policy_number)
