SELECT classifier_type, least(floor(10 * prediction_confidence) + 1, 10)::INT AS bin, count(*) AS n,
       avg(prediction_confidence) AS mean_confidence,
       count(*) FILTER (list_contains(labels, top_category)) / count(*) AS hit_rate
FROM ${_latest_predictions} JOIN threat_reports USING (report_id)
GROUP BY ALL
