WITH shown AS (
    SELECT c.*, u.sees_clear_values IS TRUE AS is_clear
    FROM (SELECT *, unnest(['admin_01', 'insight_01']) AS viewer FROM load_dim_customer) c
    LEFT JOIN user_access u ON u.user_name = upper(c.viewer)
)
SELECT viewer, customer_id, first_name, last_name,
    if(is_clear, ssn, 'XXX-XX-' || regexp_replace(ssn, '\D', '', 'g')[-4:]) AS ssn,
    if(is_clear OR email IS NULL, email, '***MASKED***') AS email,
    if(is_clear OR phone IS NULL, phone, '***MASKED***') AS phone,
    if(is_clear OR address IS NULL, address, '***MASKED ADDRESS***') AS address,
    city, state, zip
FROM shown
