SELECT 'extracted_entities' AS table_name, id, run_id, report_id FROM ${_latest_mentions}
UNION ALL
SELECT 'classifications', id, run_id, report_id FROM ${_latest_predictions}
