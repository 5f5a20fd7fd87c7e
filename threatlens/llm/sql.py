"""DuckDB SQL reference implementations of the corpus queries, written for clarity, not scale."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS w,
        least(len(w), 10) AS n
    FROM benchmark
),
windows AS (
    SELECT item_id, n,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE n > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM stretches JOIN windows USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

TEXT_MEASURES = f"""
WITH
docs AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS start,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS phrase
    FROM docs
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(t, '[ \\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

_NEAREST_CENTROIDS = """
nearest_{n} AS MATERIALIZED (
    SELECT number, vec_id, point, cluster, centroid,
        [point[i] - centroid[i] FOR i IN range(1, 65)] AS gaps,
        list_sum([gap * gap FOR gap IN gaps])::BIGINT AS distance
    FROM points, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1
)"""
_UPDATED_CENTROIDS = """
means_{n} AS (
    SELECT cluster, i, floor(sum(point[i]) / count(*))::BIGINT AS mean
    FROM nearest_{n}, range(1, 65) AS places(i) GROUP BY cluster, i
),
centroids_{next} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{n}
    LEFT JOIN (SELECT cluster, list(mean ORDER BY i) AS moved FROM means_{n} GROUP BY cluster)
        USING (cluster)
)"""
_KMEANS_ITERATIONS = ",".join(
    f"{_NEAREST_CENTROIDS},{_UPDATED_CENTROIDS}".format(n=n, next=n + 1)
    for n in range(3)
)

EMBEDDING_CLUSTERS = f"""
WITH
points AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id,
        [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1)::INTEGER AS cluster,
        point AS centroid
    FROM points QUALIFY cluster < 16
),{_KMEANS_ITERATIONS},{_NEAREST_CENTROIDS.format(n=3)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest_3
"""
