WITH links AS (SELECT report_id, indicator, count(*) OVER (PARTITION BY report_id) AS size FROM ${_links})
SELECT a.report_id AS report_a, b.report_id AS report_b, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard
FROM links AS a JOIN links AS b ON a.indicator = b.indicator AND a.report_id < b.report_id
GROUP BY a.report_id, b.report_id, a.size, b.size
HAVING n_shared >= 3
