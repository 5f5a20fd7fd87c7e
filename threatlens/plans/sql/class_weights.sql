SELECT categories.category,
       count(*) FILTER (list_contains(labels, categories.category)) AS n_positive,
       count(report_id) - n_positive AS n_negative,
       count(report_id) / nullif(2 * n_positive, 0) AS positive_weight,
       count(report_id) / nullif(2 * n_negative, 0) AS negative_weight
FROM categories
LEFT JOIN (SELECT report_id, labels FROM threat_reports JOIN ${holdout_split} USING (report_id) WHERE subset = 'train') ON true
GROUP BY categories.category
