SELECT category, count(*) AS n_reports, avg(token_count) AS avg_token_count,
       sum(ioc_count)::BIGINT AS total_iocs, sum(n_mentions)::BIGINT AS total_entities,
       (row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST))::INT AS place
FROM ${_annotated_batch}
GROUP BY category
