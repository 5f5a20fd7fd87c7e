WITH weights AS (
    SELECT actor, entity_subtype, value, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY actor)) AS weight
    FROM ${_actors} JOIN ${_entities} USING (report_id)
    WHERE entity_subtype IN ('malware', 'mitre_technique')
    GROUP BY actor, entity_subtype, value
)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS n_shared, sum(a.weight * b.weight) AS similarity
FROM weights AS a JOIN weights AS b USING (entity_subtype, value)
WHERE a.actor < b.actor
GROUP BY ALL
