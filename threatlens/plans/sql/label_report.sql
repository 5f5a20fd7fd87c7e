WITH measures AS (
    SELECT classifier_type, category, id,
           coalesce(sum(predicted * actual) / nullif(sum(predicted), 0), 0) AS p,
           coalesce(sum(predicted * actual) / nullif(sum(actual), 0), 0) AS r,
           coalesce(2 * sum(predicted * actual) / nullif(sum(predicted + actual), 0), 0) AS f,
           sum(actual)::BIGINT AS n
    FROM ${_decisions}
    WHERE is_latest
    GROUP BY GROUPING SETS ((classifier_type, category), (classifier_type, id), (classifier_type))
)
SELECT classifier_type, coalesce(category, 'micro avg') AS label, p AS precision_score, r AS recall_score, f AS f1, n AS support
FROM measures WHERE id IS NULL
UNION ALL
SELECT classifier_type, if(id IS NULL, 'macro avg', 'samples avg'), avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM measures WHERE id IS NOT NULL OR category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT classifier_type, 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
       sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT
FROM measures WHERE category IS NOT NULL GROUP BY classifier_type
