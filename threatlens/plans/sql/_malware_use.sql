SELECT lower(source_name) AS actor, lower(target_name) AS malware, count(*) AS n_edges
FROM ${stix_relationships}
WHERE relationship_type = 'uses' AND source_type = 'threat-actor' AND target_type = 'malware'
  AND source_name IS NOT NULL AND target_name IS NOT NULL
GROUP BY ALL
