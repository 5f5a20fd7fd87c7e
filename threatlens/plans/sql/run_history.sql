WITH starts AS (
    SELECT DISTINCT ON (run_id) run_id, event_at AS started_at, classifier_type
    FROM run_events WHERE event_type = 'start' ORDER BY event_at
), ends AS (
    SELECT DISTINCT ON (run_id) run_id, event_at AS completed_at, n_reports, n_classified, n_entities, metrics
    FROM run_events WHERE event_type = 'complete' ORDER BY event_at DESC
)
SELECT run_id, started_at, completed_at, classifier_type, if(completed_at IS NULL, 'running', 'completed') AS status,
       n_reports, n_classified, n_entities, metrics, row_number() OVER (ORDER BY started_at DESC, run_id) AS recency
FROM starts LEFT JOIN ends USING (run_id)
