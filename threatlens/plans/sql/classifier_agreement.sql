WITH pairs AS (
    SELECT report_id, max(predicted_labels) FILTER (classifier_type = 'tfidf_sgd') AS linear,
           max(predicted_labels) FILTER (classifier_type = 'transformer') AS transformer
    FROM ${_latest_predictions} GROUP BY ALL
), votes AS (
    SELECT category, list_contains(linear, category)::INT AS a, list_contains(transformer, category)::INT AS b
    FROM categories LEFT JOIN pairs ON linear IS NOT NULL AND transformer IS NOT NULL
), counts AS (
    SELECT category, count(*) FILTER (a + b = 2) AS n_both, count(*) FILTER (a > b) AS n_linear_only,
           count(*) FILTER (a < b) AS n_transformer_only, count(*) FILTER (a + b = 0) AS n_neither,
           avg((a = b)::INT) AS observed, avg(a) * avg(b) + (1 - avg(a)) * (1 - avg(b)) AS by_chance
    FROM votes GROUP BY category
)
SELECT * EXCLUDE (observed, by_chance), (observed - by_chance) / nullif(1 - by_chance, 0) AS kappa FROM counts
