SELECT customer_id, count(*) AS policy_count,
    count(DISTINCT regexp_replace(ssn, '\D', '', 'g'))
        FILTER (regexp_matches(ssn, '\d')) AS ssn_count,
    count(DISTINCT (upper(trim(first_name, ' ')), upper(trim(last_name, ' '))))
        FILTER (trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '') AS name_count
FROM policy_book
GROUP BY customer_id
HAVING ssn_count > 1 OR name_count > 1
