WITH RECURSIVE neighbors AS MATERIALIZED (SELECT * FROM ${_neighbors}),
actors AS (SELECT * FROM ${_actors} SEMI JOIN threat_reports USING (report_id)),
chosen AS (SELECT actor FROM actors GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 1),
reached(report_id, hops) USING KEY (report_id) AS (
    SELECT report_id, 0 FROM actors JOIN chosen USING (actor)
    UNION ALL
    SELECT DISTINCT neighbor, hops + 1
    FROM reached JOIN neighbors USING (report_id)
    WHERE neighbor NOT IN (SELECT report_id FROM recurring.reached)
)
SELECT report_id, (FROM chosen) AS actor, hops FROM reached
