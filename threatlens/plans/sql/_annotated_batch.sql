SELECT delivery_id, report_id, category, token_count, ioc_count, coalesce(n, 0) AS n_mentions
FROM ${_accepted}
JOIN ${preprocess_reports} USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM ${extract_entities} GROUP BY ALL) USING (delivery_id)
