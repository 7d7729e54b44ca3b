SELECT CASE WHEN holds AND claims THEN 'BOTH_POLICY_AND_CLAIM' WHEN holds THEN 'POLICY_ONLY'
    ELSE 'CLAIM_ONLY' END
        AS customer_segment,
    count(*) AS customer_count
FROM (
    SELECT customer_id IN (SELECT customer_id FROM sold_policies) AS holds,
        customer_id IN (SELECT customer_id FROM claim_book) AS claims
    FROM assign_surrogate_keys
)
WHERE holds OR claims
GROUP BY ALL
