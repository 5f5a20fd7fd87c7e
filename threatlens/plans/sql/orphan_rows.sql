SELECT * FROM (
    SELECT 'extracted_entities' AS table_name, id, run_id, report_id FROM extracted_entities
    UNION ALL
    SELECT 'classifications', id, run_id, report_id FROM classifications
) ANTI JOIN threat_reports USING (report_id)
WHERE report_id IS NOT NULL
