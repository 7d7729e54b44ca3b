WITH states AS (
    SELECT *, to_json(row(*COLUMNS(* EXCLUDE (source_file, load_timestamp, is_raw, step))))
        AS fields
    FROM policy_states
)
SELECT n.policy_number, n.load_timestamp, if(n.step = 1, 'INSERT', 'UPDATE') AS change_type,
    n.source_file, n.annual_premium, n.policy_status,
    o.annual_premium AS old_annual_premium, o.policy_status AS old_policy_status,
    n.fields IS DISTINCT FROM o.fields AS data_changed
FROM states n
LEFT JOIN states o ON o.policy_number = n.policy_number AND o.step = n.step - 1
WHERE n.is_raw
