WITH reported AS (
    SELECT actor, value AS malware, count(*) AS n
    FROM ${_actors} JOIN ${_entities} USING (report_id) WHERE entity_subtype = 'malware' GROUP BY ALL
)
SELECT actor, malware, coalesce(feed.n_edges, 0) AS n_edges, coalesce(n, 0) AS n_reports,
       CASE WHEN n IS NULL THEN 'feed_only' WHEN feed.n_edges IS NULL THEN 'reports_only' ELSE 'both' END AS evidence
FROM ${_malware_use} AS feed FULL JOIN reported USING (actor, malware)
