WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(string_split_regex(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
),
starts AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
),
singles AS (SELECT lang, w1 AS word, count(*) AS f FROM starts GROUP BY ALL),
pairs AS (SELECT lang, w1, w2, count(*) AS f FROM starts WHERE w2 IS NOT NULL GROUP BY ALL),
triples AS (
    SELECT lang, w1, w2, w3, count(*) AS f FROM starts WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 10
),
around AS (
    SELECT lang, w1, w2, max(f) AS f
    FROM (SELECT lang, w1, w2, f FROM triples UNION ALL SELECT lang, w2, w3, f FROM triples)
    GROUP BY ALL
),
cuts AS (
    SELECT p.lang, p.w1 || ' ' || p.w2 AS phrase, p.f AS a, 1 AS cut, x.f AS l, y.f AS r
    FROM pairs p
    JOIN singles x ON x.lang = p.lang AND x.word = p.w1
    JOIN singles y ON y.lang = p.lang AND y.word = p.w2
    LEFT JOIN around t ON t.lang = p.lang AND t.w1 = p.w1 AND t.w2 = p.w2
    WHERE p.f >= 10 AND 100 * coalesce(t.f, 0) < 50 * p.f
    UNION ALL
    SELECT t.lang, concat_ws(' ', t.w1, t.w2, t.w3), t.f, 1, x.f, y.f
    FROM triples t
    JOIN singles x ON x.lang = t.lang AND x.word = t.w1
    JOIN pairs y ON y.lang = t.lang AND y.w1 = t.w2 AND y.w2 = t.w3
    UNION ALL
    SELECT t.lang, concat_ws(' ', t.w1, t.w2, t.w3), t.f, 2, x.f, y.f
    FROM triples t
    JOIN pairs x ON x.lang = t.lang AND x.w1 = t.w1 AND x.w2 = t.w2
    JOIN singles y ON y.lang = t.lang AND y.word = t.w3
),
weakest AS (
    SELECT *, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM singles GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
