SELECT 'total' AS section, name, n FROM ${table_stats}
UNION ALL BY NAME
SELECT 'run' AS section, run_id AS name, n_reports AS n, status, n_classified, n_entities FROM ${run_history} WHERE recency <= 10
UNION ALL BY NAME
SELECT 'category' AS section, top_category AS name, n, avg_confidence FROM ${classification_summary}
