WITH offered(table_name, id, moment, is_refused) AS (
    SELECT 'threat_reports', NULL::BIGINT, created_at, false FROM threat_reports
    UNION ALL
    SELECT 'extracted_entities', id, extracted_at,
           report_id IS NOT NULL AND NOT EXISTS (FROM threat_reports r WHERE r.report_id = e.report_id)
    FROM extracted_entities e
    UNION ALL
    SELECT 'classifications', id, classified_at,
           report_id IS NOT NULL AND NOT EXISTS (FROM threat_reports r WHERE r.report_id = c.report_id)
    FROM classifications c
    UNION ALL
    SELECT 'runs', NULL, started_at, false FROM ${run_history}
)
SELECT table_name, count(is_refused) AS n_offered, count(*) FILTER (NOT is_refused) AS n_written,
       count(*) FILTER (is_refused) AS n_refused, n_written AS n_stored,
       max(id) FILTER (NOT is_refused) AS max_id, max(moment) FILTER (NOT is_refused) AS latest_at
FROM unnest(['threat_reports', 'extracted_entities', 'classifications', 'runs']) AS names(table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
