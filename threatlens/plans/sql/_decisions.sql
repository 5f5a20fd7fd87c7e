-- One row per category and prediction whose report is stored.
SELECT id, run_id, classifier_type, categories.category,
       (probabilities ->> categories.category)::DOUBLE AS score,
       coalesce(list_contains(predicted_labels, categories.category), false)::INT AS predicted,
       coalesce(list_contains(labels, categories.category), false)::INT AS actual,
       id IN (SELECT id FROM ${_latest_predictions}) AS is_latest
FROM classifications JOIN threat_reports USING (report_id), categories
