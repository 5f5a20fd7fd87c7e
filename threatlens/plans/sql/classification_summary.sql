SELECT top_category, count(*) AS n,
       ((2 * sum((prediction_confidence * 1e12)::HUGEINT) + n * 1000000000) // (n * 2000000000)) / 1000 AS avg_confidence,
       (row_number() OVER (ORDER BY n DESC, top_category))::INT AS place
FROM classifications
GROUP BY top_category
