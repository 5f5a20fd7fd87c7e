SELECT delivery_id, start_pos, end_pos, left(entity_value, end_pos - start_pos) AS technique_id, entity_value
FROM ${extract_entities}
WHERE entity_type = 'mitre_techniques'
