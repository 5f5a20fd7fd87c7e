WITH weekly AS (
    SELECT entity_subtype, value AS entity, date_trunc('week', reported_at)::DATE AS week_start, count(*) AS n_reports
    FROM ${_stored_entities} WHERE entity_type != 'iocs' AND reported_at IS NOT NULL GROUP BY ALL
)
SELECT *, n_reports >= 5 AND n_reports > 3 * baseline AS is_spike
FROM (
    SELECT weekly.*, coalesce(sum(earlier.n_reports), 0) / 4 AS baseline
    FROM weekly LEFT JOIN weekly AS earlier
      ON (earlier.entity_subtype, earlier.entity) = (weekly.entity_subtype, weekly.entity)
     AND weekly.week_start - earlier.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
