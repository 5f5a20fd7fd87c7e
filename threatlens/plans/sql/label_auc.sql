WITH ranked AS (
    SELECT classifier_type, category, actual, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM ${_decisions}
    WHERE is_latest
    WINDOW by_score AS (PARTITION BY classifier_type, category ORDER BY score)
)
SELECT classifier_type, category, sum(actual)::BIGINT AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mid_rank * actual) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY classifier_type, category
