WITH judged AS MATERIALIZED (
    SELECT report_id, text,
           CASE WHEN report_id IN (SELECT report_id FROM ${stale_mentions} SEMI JOIN ${_latest_mentions} USING (id)) THEN 'stale'
                WHEN report_id IN (SELECT report_id FROM extracted_entities) THEN 'ok'
                ELSE 'missing' END AS mention_state
    FROM threat_reports
), texts AS (
    SELECT report_id AS id, text FROM judged WHERE mention_state != 'ok'
), report_feed AS (
    -- The statement for predictions reads this name.
    SELECT report_id AS delivery_id, text FROM judged
    WHERE mention_state = 'stale' OR NOT EXISTS (FROM classifications WHERE report_id = judged.report_id)
), parts AS (
    SELECT report_id, mention_state FROM judged
    UNION ALL BY NAME
    SELECT report_id, 1 AS mention FROM extracted_entities
    WHERE report_id IS NULL OR report_id IN (SELECT report_id FROM judged WHERE mention_state = 'ok')
    UNION ALL BY NAME
    SELECT id AS report_id, 1 AS mention, 1 AS new_mention FROM ${_mentions}
    UNION ALL BY NAME
    SELECT report_id, 1 AS prediction FROM classifications
    WHERE report_id IS NULL OR report_id IN (SELECT report_id FROM judged)
    UNION ALL BY NAME
    SELECT delivery_id AS report_id, 1 AS prediction, top_category FROM ${predict_labels}
)
SELECT report_id, max(mention_state) AS mention_state, count(mention) AS n_mentions,
       count(new_mention) AS n_new_mentions, count(prediction) AS n_predictions,
       max(top_category) AS new_top_category
FROM parts
GROUP BY report_id
