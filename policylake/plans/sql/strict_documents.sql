-- The claim texts that are one strict JSON value without a repeated key.
-- DuckDB itself lets trailing commas, NaN and infinity through.
WITH parseable AS MATERIALIZED (
    SELECT text
    FROM (SELECT raw_data AS text FROM claims_raw UNION SELECT line_text FROM claim_stage)
    WHERE json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    )
)
SELECT text
FROM (SELECT row_number() OVER () AS id, text FROM parseable) AS d, json_tree(d.text) AS node
GROUP BY d.id, text
HAVING count(*) = count(DISTINCT (node.parent, node.key))
