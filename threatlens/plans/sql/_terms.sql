-- The word 1-, 2- and 3-grams of the enclosing query's `texts` (id, text).
-- DuckDB has no NFKD, so accents, the common ligatures and full-width forms are folded one by one.
WITH folded AS (
    SELECT id, regexp_extract_all(strip_accents(translate(
        replace(replace(replace(lower(text), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬀ', 'ff'),
        'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ', 'abcdefghijklmnopqrstuvwxyz'
    )), '[\pL\pN_]{2,}') AS tokens
    FROM texts
), grams AS (
    SELECT id, [token, token || ' ' || lead(token) OVER in_text,
                token || ' ' || lead(token) OVER in_text || ' ' || lead(token, 2) OVER in_text] AS terms
    FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM folded)
    WINDOW in_text AS (PARTITION BY id ORDER BY i)
)
SELECT id, term, n_words, count(*)::INT AS tf
FROM (SELECT id, unnest(terms) AS term, unnest([1, 2, 3]) AS n_words FROM grams)
WHERE term IS NOT NULL
GROUP BY ALL
