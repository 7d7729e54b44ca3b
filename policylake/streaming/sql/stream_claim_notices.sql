SELECT fnol_datetime::DATE AS notice_date, upper(trim(report_channel, ' ')) AS report_channel,
    count(DISTINCT claim_id) AS claim_count
FROM shred_claims
WHERE claim_id IS NOT NULL AND fnol_datetime IS NOT NULL
GROUP BY ALL
