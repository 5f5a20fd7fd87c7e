SELECT report_id,
       string_agg(if(list_contains(labels, categories.category), '1', '0'), '' ORDER BY label_index) AS label_bits,
       coalesce(string_agg(categories.category, ',' ORDER BY label_index) FILTER (list_contains(labels, categories.category)), '') AS known_labels
FROM threat_reports, categories
GROUP BY report_id
