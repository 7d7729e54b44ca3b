WITH cells AS (
    SELECT column_name, text, count(text) OVER (PARTITION BY column_name, text) AS frequency
    FROM policies_raw
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name, load_timestamp))))
)
SELECT column_name, count(frequency) AS row_count, count(frequency) - count(text) AS null_count,
    count(*) FILTER (text <> trim(text, ' ')) AS padded_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length, first(text ORDER BY frequency DESC, text) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM (DESCRIBE SELECT * EXCLUDE (file_name, load_timestamp) FROM policies_raw)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
