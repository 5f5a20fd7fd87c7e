WITH families AS (
    SELECT DISTINCT source_ref AS indicator_id, lower(target_name) AS malware
    FROM ${stix_relationships}
    WHERE relationship_type = 'indicates' AND source_type = 'indicator' AND target_type = 'malware' AND target_name IS NOT NULL
), weights AS (
    SELECT indicator_id, actor, sum(n_edges)::BIGINT AS weight FROM families JOIN ${_malware_use} USING (malware) GROUP BY ALL
)
SELECT indicator_id, n_families, count(actor) AS n_actors, first(actor ORDER BY weight DESC, actor) AS top_actor,
       coalesce(max(weight), 0) AS top_weight
FROM (SELECT indicator_id, count(*) AS n_families FROM families GROUP BY ALL) LEFT JOIN weights USING (indicator_id)
GROUP BY ALL
