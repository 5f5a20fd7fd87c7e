WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, indicator IN (SELECT 'ioc_' || ioc_type || ':' || lower(ioc_value) FROM ${stix_indicators} WHERE ioc_type IS NOT NULL) AS is_listed
    FROM ${_links}
), scores(step, indicator, score) AS (
    SELECT DISTINCT 0, indicator, is_listed::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, indicator, if(is_listed, 1, 0.85 * avg(of_report))
    FROM (SELECT step, indicator, is_listed, avg(score) OVER (PARTITION BY report_id) AS of_report FROM scores JOIN links USING (indicator))
    WHERE step < 10
    GROUP BY step, indicator, is_listed
)
SELECT DISTINCT entity_subtype, value AS ioc_value, is_listed, score FROM scores JOIN links USING (indicator) WHERE step = 10
