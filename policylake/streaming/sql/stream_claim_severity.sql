SELECT upper(trim(state, ' ')) AS state, trim(city, ' ') AS city, count(*) AS closed_claims,
    (round(sum(total_incurred) * 100 / count(*)) / 100)::DECIMAL(12, 2) AS avg_closed_claim_severity
FROM stream_claims
WHERE upper(trim(claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID')
    AND state IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
