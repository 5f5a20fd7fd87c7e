SELECT delivery_id,
       coalesce(string_agg(category, ',' ORDER BY label_index) FILTER (margin > 0), 'unknown') AS predicted_labels,
       first(category ORDER BY probability DESC, label_index) AS top_category, max(probability) AS confidence
FROM ${score_labels} JOIN categories USING (category)
GROUP BY delivery_id
