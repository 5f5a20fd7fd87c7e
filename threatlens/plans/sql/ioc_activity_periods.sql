WITH gaps AS (
    SELECT entity_subtype, value AS ioc_value, reported_at,
           if(lag(reported_at) OVER (PARTITION BY entity_subtype, value ORDER BY reported_at) + INTERVAL 168 HOUR >= reported_at, 0, 1) AS opens
    FROM ${_stored_entities}
    WHERE entity_subtype IN ('ioc_ipv4', 'ioc_domain') AND reported_at IS NOT NULL
)
SELECT entity_subtype, ioc_value, period_no, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS n_reports
FROM (SELECT *, (sum(opens) OVER (PARTITION BY entity_subtype, ioc_value ORDER BY reported_at))::INT AS period_no FROM gaps)
GROUP BY ALL
