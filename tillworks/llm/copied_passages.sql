WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, coalesce(place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id, false) AS copied FROM runs
), covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), outcomes AS (
    SELECT doc_no, count(*) FILTER (removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256,
       coalesce(kept, '') AS text
FROM texts LEFT JOIN outcomes USING (doc_no)
