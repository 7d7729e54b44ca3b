SELECT report_channel, claim_type, count(*) AS claim_count, count(*) - count(days) AS negative_lags,
    (round(sum(days) * 100 / count(days)) / 100)::DECIMAL(12, 2) AS avg_lag_days,
    list_sort(list(days))[(count(days) + 1) // 2]::INT AS median_lag_days,
    list_sort(list(days))[(count(days) * 9 + 9) // 10]::INT AS p90_lag_days
FROM (
    SELECT *, if(fnol_datetime::DATE >= incident_date, fnol_datetime::DATE - incident_date, NULL)
        AS days
    FROM book_claims
)
GROUP BY report_channel, claim_type
