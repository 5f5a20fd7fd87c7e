SELECT indicator_id, ioc_type, ioc_value, count(report_id) AS n_reports,
       count(*) FILTER (reported_at >= valid_from) AS n_since_valid,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen
FROM ${stix_indicators} LEFT JOIN ${_stored_entities} ON entity_subtype = 'ioc_' || ioc_type AND value = lower(ioc_value)
WHERE ioc_type IS NOT NULL
GROUP BY ALL
