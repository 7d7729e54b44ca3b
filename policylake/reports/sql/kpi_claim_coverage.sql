SELECT count(*) AS total_active_policies,
    count(*) FILTER (claims > 0) AS active_policies_with_claim,
    (round(10000 * active_policies_with_claim / nullif(count(*), 0)) / 100)::DECIMAL(5, 2)
        AS matching_coverage_pct
FROM sold_policies_with_claims
WHERE active_flag = 1
