WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM document_words)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, other FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = origin) AS n_shingles,
    min(reached.doc_id) AS component_id,
    component_id = origin AS kept
FROM reached
GROUP BY origin
