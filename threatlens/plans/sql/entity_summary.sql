SELECT delivery_id, entity_type,
       string_agg(DISTINCT entity_value, ', ' ORDER BY entity_value) AS entity_values,
       count(DISTINCT entity_value)::INT AS n_values, count(*)::INT AS n_mentions
FROM ${extract_entities}
GROUP BY ALL
