SELECT id, report_id,
       if(entity_subtype = 'mitre_technique', split_part(entity_value, ' ', 1), entity_value) AS expected,
       substr(coalesce(text, ''), start_pos + 1, end_pos - start_pos) AS found
FROM extracted_entities JOIN threat_reports USING (report_id)
WHERE expected != found
