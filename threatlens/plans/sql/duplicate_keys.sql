SELECT * FROM (
    SELECT 'report_feed' AS table_name, report_id AS key_value, count(*) AS n_rows,
           count(DISTINCT ("timestamp", title, text, category, labels, severity, confidence, source, tlp)) AS n_versions
    FROM report_feed GROUP BY report_id
    UNION ALL
    SELECT 'run_events', run_id, count(*), count(DISTINCT run_events)
    FROM run_events WHERE event_type = 'start' GROUP BY run_id
)
WHERE key_value IS NULL OR n_rows > 1
