SELECT 'total_reports' AS name, count(*) AS n FROM threat_reports
UNION ALL SELECT 'total_classifications', count(*) FROM classifications
UNION ALL SELECT 'total_entities', count(*) FROM extracted_entities
UNION ALL SELECT 'total_runs', count(*) FROM ${run_history}
