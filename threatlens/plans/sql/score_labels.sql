WITH sums AS (
    SELECT delivery_id, label_index, sum(value * weights[label_index + 1]) AS total
    FROM ${_model_values}, categories
    GROUP BY ALL
), intercepts AS (
    SELECT delivery_id, categories.category, label_index, weights[label_index + 1] AS intercept
    FROM report_feed, categories, model_terms
    WHERE term = '<intercept>'
)
SELECT delivery_id, category, coalesce(total, 0) + intercept AS margin,
       (least(greatest(margin, -1), 1) + 1) / 2 AS probability
FROM intercepts LEFT JOIN sums USING (delivery_id, label_index)
