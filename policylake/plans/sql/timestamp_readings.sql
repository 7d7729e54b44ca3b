-- What each text in a date or time field of either feed means as a timestamp.
WITH texts AS (
    SELECT unnest([effective_date, expiration_date]) AS text FROM policies_raw
    UNION
    SELECT unnest([incident_date, fnol_datetime]) FROM claim_texts
), parts AS (
    SELECT text, regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?'
            || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['day', 'clock', 'seconds', 'fraction']
    ) AS p
    FROM texts
)
SELECT text, try_cast(
    p.day || ' ' || coalesce(nullif(p.clock, ''), '00:00') || coalesce(nullif(p.seconds, ''), ':00')
        || coalesce(p.fraction, '') AS TIMESTAMP
) AS moment
FROM parts
WHERE p.day IS NULL OR p.day NOT LIKE '0000%'
