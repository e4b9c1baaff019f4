WITH terms AS (
    SELECT doc_no, doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_no, doc_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT row_number() OVER () AS doc_no, doc_id, text FROM documents)
    )
    GROUP BY ALL
), asked AS (
    SELECT item_id, text, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), lengths AS (
    SELECT doc_no, sum(tf) AS n FROM terms GROUP BY doc_no
), norms AS (
    SELECT doc_no, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms GROUP BY term
), scores AS (
    SELECT item_id, text, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN terms USING (term) JOIN weights USING (term) JOIN norms USING (doc_no)
    GROUP BY item_id, text, doc_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
