SELECT delivery_id, report_id, token_count, ioc_count, coalesce(n, 0)::INT AS n_mentions,
       predicted_labels, top_category, predicted.confidence
FROM report_feed
JOIN ${preprocess_reports} USING (delivery_id)
JOIN ${predict_labels} AS predicted USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM ${extract_entities} GROUP BY ALL) USING (delivery_id)
