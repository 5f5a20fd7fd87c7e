SELECT run_id, coalesce(runs.status, 'unlogged') AS status,
       n_entities AS declared_entities, coalesce(mentions.n, 0) AS stored_entities,
       n_classified AS declared_classified, coalesce(predictions.n, 0) AS stored_classified,
       coalesce(runs.status = 'completed' AND n_entities = stored_entities AND n_classified = stored_classified, false) AS is_consistent
FROM ${run_history} AS runs
FULL JOIN (SELECT run_id, count(*) AS n FROM extracted_entities GROUP BY ALL) AS mentions USING (run_id)
FULL JOIN (SELECT run_id, count(*) AS n FROM classifications GROUP BY ALL) AS predictions USING (run_id)
