SELECT actor, technique_id, coalesce(name, 'Unknown Technique') AS technique_name, count(*) AS n_reports, count(*) / reach AS share
FROM (SELECT *, count(*) OVER (PARTITION BY actor) AS reach FROM ${_actors})
JOIN (
    SELECT DISTINCT report_id, left(entity_value, 5) AS technique_id FROM extracted_entities WHERE entity_subtype = 'mitre_technique'
) USING (report_id)
LEFT JOIN techniques USING (technique_id)
GROUP BY actor, technique_id, name, reach
