WITH delivered AS (SELECT * FROM ${_accepted} JOIN ${preprocess_reports} USING (delivery_id))
SELECT report_id, if(created_at IS NULL, 'inserted', 'replaced') AS change, reported_at, delivered.category,
       delivered.severity, cleaned_text, token_count, ioc_count, created_at AS old_created_at
FROM delivered LEFT JOIN threat_reports USING (report_id)
UNION ALL
SELECT report_id, 'kept', "timestamp", category, severity, text, 0, 0, created_at
FROM threat_reports ANTI JOIN delivered USING (report_id)
