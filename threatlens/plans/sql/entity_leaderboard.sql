SELECT entity_subtype, entity_value, left(entity_value, 40) AS short_label, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY entity_subtype ORDER BY occurrences DESC, entity_value))::INT AS place
FROM ${_latest_mentions}
GROUP BY entity_subtype, entity_value
QUALIFY place <= 20
