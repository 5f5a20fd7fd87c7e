WITH texts AS (SELECT report_id AS id, text FROM threat_reports)
SELECT *
FROM (SELECT id AS report_id, * EXCLUDE (id) FROM ${_name_spans})
ANTI JOIN extracted_entities USING (report_id, entity_subtype, start_pos, end_pos)
