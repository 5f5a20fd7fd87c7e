WITH texts AS (SELECT page_id AS id, concat(url, ' ', html) AS text FROM pages)
SELECT ioc_type, value AS ioc_value, count(DISTINCT id) AS n_pages, count(*) AS n_hits, min(id) AS first_page_id
FROM ${_ioc_spans}
GROUP BY ALL
