WITH rankings AS (SELECT ['critical', 'high', 'medium', 'low', 'informational'] AS severities, ['RED', 'AMBER', 'GREEN', 'WHITE'] AS markers)
SELECT entity_subtype, value AS ioc_value, count(*) AS n_reports, count(DISTINCT source) AS n_sources,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen,
       arg_min(severity, list_position(severities, severity)) AS worst_severity,
       arg_min(tlp, list_position(markers, tlp)) AS strictest_tlp
FROM ${_stored_entities}, rankings
WHERE entity_type = 'iocs'
GROUP BY ALL
