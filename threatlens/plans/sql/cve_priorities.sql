SELECT *, rank() OVER (ORDER BY n_severe DESC, n_actors DESC, n_reports DESC) AS priority
FROM (
    SELECT upper(value) AS cve, count(DISTINCT report_id) AS n_reports,
           count(DISTINCT report_id) FILTER (severity IN ('critical', 'high')) AS n_severe,
           count(DISTINCT actor) AS n_actors, max(reported_at) AS last_seen
    FROM ${_stored_entities} LEFT JOIN ${_actors} USING (report_id)
    WHERE entity_subtype = 'ioc_cve'
    GROUP BY ALL
)
