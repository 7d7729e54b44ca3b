-- Since when each policy is known. Those of the book have always been.
SELECT policy_number, min(load_timestamp) AS known_since
FROM (
    SELECT policy_number, load_timestamp FROM valid_policies
    UNION ALL
    SELECT policy_number, TIMESTAMP '0001-01-01' FROM policy_book
)
GROUP BY policy_number
