WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, words[place:place + width - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces))
    WHERE place + width - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 30
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1
), insides AS (
    SELECT lang, a AS longer, len(words) AS width,
           unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS inside
    FROM candidates
), weakest AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), kept AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM weakest
    WHERE NOT EXISTS (
        FROM insides WHERE insides.lang = weakest.lang AND inside = words AND width > len(words) AND 100 * longer >= 80 * a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
