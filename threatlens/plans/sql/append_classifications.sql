SELECT report_id, 'tfidf_sgd' AS classifier_type, predicted_labels, top_category,
       predicted.confidence AS prediction_confidence,
       1 + (SELECT count(*) FROM classifications WHERE classifications.report_id = accepted.report_id) AS n_stored
FROM ${_accepted} AS accepted JOIN ${predict_labels} AS predicted USING (delivery_id)
