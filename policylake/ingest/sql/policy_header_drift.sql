WITH files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines, [
        'policy_number', 'customer_id', 'first_name', 'last_name', 'ssn', 'email', 'phone',
        'address', 'city', 'state', 'zip', 'policy_type', 'effective_date', 'expiration_date',
        'annual_premium', 'payment_frequency', 'renewal_flag', 'policy_status', 'marital_status',
        'agent_id', 'agency_name', 'agency_region'
    ] AS expected
    FROM policy_stage
    GROUP BY file_name
), headers AS (
    SELECT f.*, [lower(name) FOR name IN coalesce(h.fields, []) IF name <> ''] AS names
    FROM files f
    LEFT JOIN split_policy_lines h ON h.file_name = f.file_name AND h.line_no = 1
)
SELECT file_name,
    array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ',')
        AS extra_columns,
    data_lines
FROM headers
