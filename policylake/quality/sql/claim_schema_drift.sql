WITH parents AS MATERIALIZED (
    SELECT text, e.key, e.value, e.type
    FROM strict_documents, json_each(text) AS e
    WHERE json_type(text) = 'OBJECT'
), members AS (
    SELECT text, key AS path, type FROM parents
    UNION ALL
    SELECT text, p.key || '.' || e.key, e.type FROM parents p, json_each(p.value) AS e
        WHERE p.type = 'OBJECT'
), shapes AS (
    SELECT DISTINCT text, path, CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS json_type
    FROM members
)
SELECT path, json_type, count(*) AS documents, min(load_timestamp) AS first_seen,
    max(load_timestamp) AS last_seen
FROM claims_raw
JOIN shapes ON text = raw_data
GROUP BY ALL
