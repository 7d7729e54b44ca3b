WITH ngrams AS (
    SELECT doc_id, place, n, array_to_string(words[place - n + 1 : place], ' ') AS ngram
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM document_words), range(1, 4) AS _(n)
    WHERE place >= n
), counted AS (
    SELECT doc_id, place, n,
        count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere,
        count(*) OVER (PARTITION BY n) - count(*) OVER (PARTITION BY n, doc_id) AS all_elsewhere
    FROM ngrams
), scored AS (
    SELECT doc_id,
        max(n) - coalesce(max(n) FILTER (elsewhere > 0), 0) AS backoffs,
        max(elsewhere) = 0 AS is_unknown,
        coalesce(
            arg_max(elsewhere / if(n = 1, all_elsewhere, context), n) FILTER (elsewhere > 0),
            1 / (max(all_elsewhere) + 1)
        ) AS frequency
    FROM counted
    LEFT JOIN (SELECT doc_id, place + 1 AS place, n + 1 AS n, elsewhere AS context FROM counted)
        USING (doc_id, place, n)
    GROUP BY doc_id, place
)
SELECT doc_id,
    count(frequency) AS n_words,
    coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (is_unknown) AS n_unknown,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
