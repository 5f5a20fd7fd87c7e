WITH actors AS (
    SELECT value AS actor, report_id, reported_at, category FROM ${_stored_entities} WHERE entity_subtype = 'threat_actor'
), companions AS (
    SELECT actor, entity_type, value, count(*) AS n FROM actors JOIN ${_entities} USING (report_id) GROUP BY ALL
), arsenal AS (
    SELECT actor, count(*) FILTER (entity_type = 'malware') AS n_malware,
           count(*) FILTER (entity_type = 'mitre_techniques') AS n_techniques, count(*) FILTER (entity_type = 'iocs') AS n_iocs,
           first(value ORDER BY n DESC, value) FILTER (entity_type = 'malware') AS top_malware
    FROM companions GROUP BY ALL
), usual AS (
    SELECT actor, first(category ORDER BY n DESC, category) AS top_category
    FROM (SELECT actor, category, count(*) AS n FROM actors WHERE category IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT *
FROM (SELECT actor, count(*) AS n_reports, min(reported_at) AS first_seen, max(reported_at) AS last_seen FROM actors GROUP BY ALL)
JOIN arsenal USING (actor) LEFT JOIN usual USING (actor)
