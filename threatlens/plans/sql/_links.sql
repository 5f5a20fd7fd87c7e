SELECT report_id, entity_subtype, value, entity_subtype || ':' || value AS indicator
FROM ${_entities}
WHERE entity_type = 'iocs' AND entity_subtype != 'ioc_cve'
