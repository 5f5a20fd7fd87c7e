WITH counts AS (
    SELECT run_id, count(*) AS n, 2 * sum(predicted * actual) AS hits, sum(predicted + actual) AS total,
           sum(actual) AS support, hits / greatest(total, 1) AS f1
    FROM ${_decisions}
    GROUP BY run_id, category
)
SELECT run_id, max(n) AS n_predictions, sum(hits) / greatest(sum(total), 1) AS f1_micro, avg(f1) AS f1_macro,
       sum(f1 * support) / greatest(sum(support), 1) AS f1_weighted
FROM counts
GROUP BY run_id
