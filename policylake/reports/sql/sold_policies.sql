-- The book's policies that have an agent, with their agent's and customer's current attributes.
SELECT f.*, upper(trim(b.policy_type, ' ')) AS policy_type,
    a.agency_name, a.agency_region, c.state, c.city, c.email
FROM load_fact_policy f
JOIN policy_book b USING (policy_number)
JOIN book_agents a ON a.agent_id = f.agent_id
JOIN book_customers c ON c.customer_id = f.customer_id
