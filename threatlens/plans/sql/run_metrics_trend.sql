WITH measured AS (
    SELECT *, if(json_valid(metrics), metrics, '{}') AS document,
           CASE WHEN json_type(document, '$.f1_micro') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.f1_micro')::DOUBLE END AS f1_micro
    FROM ${run_history}
    WHERE status = 'completed'
)
SELECT run_id, classifier_type, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, f1_micro,
       lag(f1_micro IGNORE NULLS) OVER (PARTITION BY classifier_type ORDER BY started_at, run_id) AS previous_f1,
       f1_micro - previous_f1 AS f1_change
FROM measured
