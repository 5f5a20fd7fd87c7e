-- Every mention of all four groups in the enclosing query's `texts` (id, text).
SELECT id, if(entity_subtype = 'malware', 'malware', 'threat_actors') AS entity_type,
       entity_subtype, entity_value, start_pos, end_pos
FROM ${_name_spans}
UNION ALL
SELECT id,
       if(ioc_type = 'mitre_technique', 'mitre_techniques', 'iocs'),
       if(ioc_type = 'mitre_technique', ioc_type, 'ioc_' || ioc_type),
       if(ioc_type = 'mitre_technique', value || ' (' || coalesce(name, 'Unknown Technique') || ')', value),
       start_pos, end_pos
FROM ${_ioc_spans} LEFT JOIN techniques ON technique_id = value
WHERE ioc_type NOT IN ('ipv4_port', 'url', 'sha1')
