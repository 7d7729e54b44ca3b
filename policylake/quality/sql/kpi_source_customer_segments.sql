SELECT if(len(feeds) = 2, 'BOTH_POLICY_AND_CLAIM', feeds[1] || '_ONLY') AS customer_segment,
    count(*) AS customer_count
FROM (
    SELECT list(feed) AS feeds
    FROM (
        SELECT customer_id, 'POLICY' AS feed FROM policies_raw
        UNION
        SELECT customer_id, 'CLAIM' FROM claim_texts
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
GROUP BY ALL
