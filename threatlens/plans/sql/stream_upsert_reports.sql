WITH accepted AS (SELECT * FROM ${_accepted})
SELECT report_id, delivery_id, reported_at, category, severity, text FROM accepted
UNION ALL
SELECT report_id, NULL, "timestamp", category, severity, text FROM threat_reports ANTI JOIN accepted USING (report_id)
