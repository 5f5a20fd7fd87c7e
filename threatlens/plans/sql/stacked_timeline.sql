WITH counts AS (SELECT * FROM ${timeline} WHERE day IS NOT NULL), grid AS (
    SELECT * FROM (SELECT DISTINCT day FROM counts), (SELECT DISTINCT category FROM counts)
)
SELECT grid.day, grid.category, coalesce(counts.n, 0) AS n,
       (sum(coalesce(counts.n, 0)) OVER (PARTITION BY grid.day ORDER BY grid.category NULLS LAST))::BIGINT AS stacked_n
FROM grid LEFT JOIN counts ON counts.day = grid.day AND counts.category IS NOT DISTINCT FROM grid.category
