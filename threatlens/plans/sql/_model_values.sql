WITH texts AS (SELECT delivery_id AS id, text FROM report_feed)
SELECT id AS delivery_id, term, weights, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS value
FROM (SELECT id, term, weights, (1 + ln(tf)) * idf AS raw FROM ${_terms} JOIN model_terms USING (term))
