WITH candidates AS (
    SELECT classifier_type, category, score AS threshold, sum(actual) OVER above AS hits, count(*) OVER above AS n_flagged,
           (sum(actual) OVER (PARTITION BY classifier_type, category))::BIGINT AS n_positive
    FROM ${_decisions}
    WHERE is_latest
    WINDOW above AS (PARTITION BY classifier_type, category ORDER BY score DESC)
)
SELECT DISTINCT ON (classifier_type, category)
       classifier_type, category, threshold, 2 * hits / (n_flagged + n_positive) AS f1, n_flagged, n_positive
FROM candidates
ORDER BY f1 DESC, threshold DESC
