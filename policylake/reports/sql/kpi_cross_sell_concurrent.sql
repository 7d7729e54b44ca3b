WITH overlapping AS (
    SELECT DISTINCT a.agency_region, a.customer_id
    FROM sold_policies a
    JOIN sold_policies h
        ON h.customer_id = a.customer_id AND h.agency_region IS NOT DISTINCT FROM a.agency_region
    WHERE a.policy_type = 'AUTO' AND h.policy_type = 'HOME'
        AND greatest(a.effective_date, h.effective_date) < least(a.expiration_date,
            h.expiration_date)
)
SELECT p.agency_region, count(DISTINCT p.customer_id) AS total_customers,
    count(DISTINCT o.customer_id) AS concurrent_customers,
    (round(10000 * concurrent_customers / total_customers) / 100)::DECIMAL(5, 2) AS concurrent_pct
FROM sold_policies p
LEFT JOIN overlapping o
    ON o.customer_id = p.customer_id AND o.agency_region IS NOT DISTINCT FROM p.agency_region
GROUP BY p.agency_region
