SELECT report_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY report_id)) AS weight
FROM (SELECT report_id, term, (1 + ln(tf)) * idf AS raw FROM ${report_terms} JOIN ${build_vocabulary} USING (term))
