-- The book's customers, cleaned, as their newest policy has them.
SELECT DISTINCT ON (customer_id)
    customer_id, trim(COLUMNS(['first_name', 'last_name']), ' '), ssn,
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '\D', '', 'g') AS phone,
    trim(COLUMNS(['address', 'city']), ' '), upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip
FROM policy_book
ORDER BY load_timestamp DESC, policy_number DESC
