SELECT report_id, token_count, ioc_count, n_mentions, 1::BIGINT AS n_predictions, top_category, 'completed' AS run_status
FROM ${_annotated_batch} JOIN ${predict_labels} USING (delivery_id)
