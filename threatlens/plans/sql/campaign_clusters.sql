WITH RECURSIVE neighbors AS MATERIALIZED (SELECT * FROM ${_neighbors}),
clusters(report_id, cluster_id) USING KEY (report_id) AS (
    SELECT report_id, report_id FROM threat_reports
    UNION ALL
    SELECT neighbor, min(changed.cluster_id)
    FROM clusters AS changed
    JOIN neighbors ON neighbors.report_id = changed.report_id
    JOIN recurring.clusters AS known ON known.report_id = neighbor AND changed.cluster_id < known.cluster_id
    GROUP BY neighbor
)
SELECT report_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
