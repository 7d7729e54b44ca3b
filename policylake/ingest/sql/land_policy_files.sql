WITH cells AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS text,
        generate_subscripts(names, 1) AS place
    FROM judged_policy_lines
    WHERE reason IS NULL
)
SELECT * EXCLUDE (file_name, line_no), file_name, TIMESTAMP '2026-03-01' AS load_timestamp
FROM (
    PIVOT cells
    ON name IN (
        'policy_number', 'customer_id', 'first_name', 'last_name', 'ssn', 'email', 'phone',
        'address', 'city', 'state', 'zip', 'policy_type', 'effective_date', 'expiration_date',
        'annual_premium', 'payment_frequency', 'renewal_flag', 'policy_status', 'marital_status',
        'agent_id', 'agency_name', 'agency_region'
    )
    USING arg_min_null(if(text IN ('', 'NULL', 'null'), NULL, text), place)
    GROUP BY file_name, line_no
)
