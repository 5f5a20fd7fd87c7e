WITH texts AS (SELECT delivery_id AS id, text FROM report_feed)
SELECT id AS delivery_id, ioc_type, value AS ioc_value, count(*)::INT AS n_hits
FROM ${_ioc_spans}
GROUP BY ALL
