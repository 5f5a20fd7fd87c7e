SELECT report_id, model_mode, if(model_mode = 'zero-shot', 'outside-entailment', 'outside-encoder') AS model_name,
       predicted_labels, top_category, decided.confidence AS prediction_confidence,
       (SELECT count(*)::INT FROM categories) AS n_categories,
       (SELECT string_agg(category, ', ' ORDER BY label_index) FROM categories) AS model_categories,
       'completed' AS run_status, count(*) OVER (PARTITION BY model_mode) AS n_classified
FROM ${threshold_labels} AS decided JOIN ${_accepted} USING (delivery_id)
WHERE status = 'ok'
