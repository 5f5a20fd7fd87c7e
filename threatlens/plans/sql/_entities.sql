-- The distinct entities of each report id, in lower case.
SELECT DISTINCT report_id, entity_type, entity_subtype, lower(entity_value) AS value
FROM extracted_entities
WHERE report_id IS NOT NULL
