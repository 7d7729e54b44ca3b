WITH states AS (
    SELECT policy_number, customer_id, agent_id, annual_premium,
        upper(trim(policy_status, ' ')) AS policy_status, load_timestamp, step
    FROM policy_states
)
SELECT n.policy_number, row_number() OVER life::INT AS version_no,
    n.customer_id, n.agent_id, n.annual_premium, n.policy_status,
    n.load_timestamp AS valid_from, lead(n.load_timestamp) OVER life AS valid_to
FROM states n
ANTI JOIN states o ON o.policy_number = n.policy_number AND o.step = n.step - 1
    AND o.customer_id = n.customer_id AND o.annual_premium = n.annual_premium
    AND o.agent_id IS NOT DISTINCT FROM n.agent_id
        AND o.policy_status IS NOT DISTINCT FROM n.policy_status
WINDOW life AS (PARTITION BY n.policy_number ORDER BY n.step)
