-- What each readable text in an amount field of either feed means in cents.
WITH texts AS (
    SELECT annual_premium AS text FROM policies_raw
    UNION
    SELECT unnest([total_incurred, total_paid]) FROM claim_texts
), numbers AS (
    SELECT text, replace(trim(text, ' '), ',', '') AS number FROM texts
)
SELECT text, try_cast(round(try_cast(number AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS amount
FROM numbers
WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
