SELECT * FROM extracted_entities
WHERE report_id IS NOT NULL
QUALIFY run_id = arg_max(run_id, id) OVER (PARTITION BY report_id)
