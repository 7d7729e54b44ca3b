SELECT state, city, (round(sum(total_incurred) * 100 / count(*)) / 100)::DECIMAL(12, 2)
    AS avg_closed_claim_severity,
    row_number() OVER (PARTITION BY state ORDER BY sum(total_incurred) * 100 / count(*) DESC,
    city)::INT
        AS city_rank
FROM book_claims
WHERE is_closed AND state || city IS NOT NULL
GROUP BY state, city
QUALIFY city_rank <= 5
