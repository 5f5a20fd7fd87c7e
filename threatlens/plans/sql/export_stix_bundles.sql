WITH forms(entity_subtype, object_type, form) AS (VALUES
    ('threat_actor', 'threat-actor', '{}'),
    ('malware', 'malware', '{}'),
    ('mitre_technique', 'attack-pattern', NULL),
    ('ioc_ipv4', 'indicator', '[ipv4-addr:value = ''{}'']'),
    ('ioc_domain', 'indicator', '[domain-name:value = ''{}'']'),
    ('ioc_sha256', 'indicator', '[file:hashes.''SHA-256'' = ''{}'']')
), objects AS (
    SELECT DISTINCT report_id, object_type,
           coalesce(replace(form, '{}', lower(entity_value)), split_part(entity_value, ' ', 1)) AS label
    FROM ${_latest_mentions} JOIN forms USING (entity_subtype) SEMI JOIN threat_reports USING (report_id)
), rules(source_type, relationship_type, target_type) AS (VALUES
    ('threat-actor', 'uses', 'malware'),
    ('threat-actor', 'uses', 'attack-pattern'),
    ('indicator', 'indicates', 'malware')
)
SELECT *, NULL AS relationship_type, NULL AS target_type, NULL AS target_label FROM objects
UNION ALL
SELECT a.*, relationship_type, target_type, b.label
FROM objects a JOIN rules ON a.object_type = source_type
JOIN objects b ON b.report_id = a.report_id AND b.object_type = target_type
