SELECT classifier_type, category, top_category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY classifier_type, category) AS share
FROM ${_latest_predictions} JOIN threat_reports USING (report_id)
GROUP BY classifier_type, category, top_category
