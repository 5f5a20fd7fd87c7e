-- Every dictionary name in the enclosing query's `texts` (id, text).
WITH names AS (
    SELECT DISTINCT kind, lower(name) AS name, regexp_extract(lower(name), '^[\pL\pN_]+') AS first_word
    FROM entity_names
), cut AS (
    SELECT id, string_split(regexp_replace(text, '[\pL\pN_]+', chr(1) || '\0' || chr(1), 'g'), chr(1)) AS pieces
    FROM texts
), words AS (
    SELECT id, lower(piece) AS word, (sum(length(piece)) OVER (PARTITION BY id ORDER BY i) - length(piece))::INT AS start_pos
    FROM (SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i FROM cut)
), longest AS (
    SELECT id, kind, start_pos, (start_pos + max(length(name)))::INT AS end_pos
    FROM words JOIN names ON word = first_word JOIN texts USING (id)
    WHERE lower(substr(text, start_pos + 1, length(name))) = name
      AND NOT regexp_matches(substr(text, start_pos + length(name) + 1, 1), '[\pL\pN_]')
    GROUP BY id, kind, start_pos
), without_overlap AS (
    SELECT id, kind, unnest(list_reduce(
        list([[start_pos, end_pos]] ORDER BY start_pos),
        lambda kept, span: if(span[1][1] >= kept[-1][2], kept || span, kept)
    )) AS span
    FROM longest
    GROUP BY id, kind
)
SELECT id, kind AS entity_subtype, span[1] AS start_pos, span[2] AS end_pos,
       substr(text, span[1] + 1, span[2] - span[1]) AS entity_value
FROM without_overlap JOIN texts USING (id)
