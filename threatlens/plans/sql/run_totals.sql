SELECT count(*) AS n_reports, avg(token_count) AS avg_token_count,
       coalesce(sum(ioc_count), 0)::BIGINT AS total_iocs, coalesce(sum(n_mentions), 0)::BIGINT AS total_entities
FROM ${_annotated_batch}
