SELECT p.*, count(c.claim_id) AS claims, coalesce(sum(c.total_incurred), 0) AS cost
FROM sold_policies p
LEFT JOIN claim_book c ON c.policy_number = p.policy_number
GROUP BY ALL
