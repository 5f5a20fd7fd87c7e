SELECT delivery_id, entity_subtype, start_pos, end_pos, entity_value
FROM ${extract_entities}
WHERE entity_type = 'iocs'
