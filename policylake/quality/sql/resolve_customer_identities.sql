WITH RECURSIVE uses AS (
    SELECT customer_id, 'ssn ' || regexp_replace(ssn, '\D', '', 'g') AS identifier
    FROM policy_book
    WHERE regexp_full_match(ssn, '\D*(\d\D*){9}')
    UNION
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) FROM policy_book
        WHERE trim(email, ' ') <> ''
), genuine AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
), reached (customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM policy_book
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN genuine a ON a.customer_id = r.other_id
    JOIN genuine b ON b.identifier = a.identifier
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS id_count FROM reached
GROUP BY customer_id
