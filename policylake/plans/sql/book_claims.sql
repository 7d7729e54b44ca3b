-- The book's claims, cleaned.
SELECT * REPLACE (
        upper(trim(claim_type, ' ')) AS claim_type, upper(trim(claim_status, ' ')) AS claim_status,
        upper(trim(report_channel, ' ')) AS report_channel, upper(trim(state, ' ')) AS state,
        trim(city, ' ') AS city, trim(zip, ' ') AS zip
    ),
    coalesce(upper(trim(claim_status, ' ')) IN ('CLOSED', 'SETTLED', 'PAID'), false) AS is_closed
FROM claim_book
