SELECT * FROM classifications
WHERE report_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY report_id, classifier_type)
