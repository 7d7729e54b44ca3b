WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER onward AS last_line,
        [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS is_removed
    FROM (
        SELECT * FROM windows WHERE last_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
    )
), spans AS (
    SELECT doc_id, {'start': min(place)::INT, 'end': (max(place) + 1)::INT} AS span
    FROM (SELECT *, place - rank() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), left(text, 0)) AS text,
    count(place) AS n_lines,
    count(is_removed) AS n_removed_lines,
    ARRAY(SELECT span FROM spans WHERE spans.doc_id = documents.doc_id ORDER BY span) AS removed_spans
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id, documents.text
