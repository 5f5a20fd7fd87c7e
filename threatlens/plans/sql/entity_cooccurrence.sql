WITH named AS (
    SELECT report_id, entity_subtype || ':' || value AS entity, count(*) OVER (PARTITION BY entity_subtype, value) AS reach
    FROM ${_entities} WHERE entity_type != 'iocs'
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_reports,
       count(*) * (SELECT count(DISTINCT report_id) FROM named) / (a.reach * b.reach) AS lift
FROM named AS a JOIN named AS b ON a.report_id = b.report_id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.reach, b.reach
