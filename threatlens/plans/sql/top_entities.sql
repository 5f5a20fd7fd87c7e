SELECT entity_type, entity_value, count(*) AS occurrences,
       (row_number() OVER (ORDER BY occurrences DESC, entity_type, entity_value))::INT AS place
FROM extracted_entities
GROUP BY entity_type, entity_value
QUALIFY place <= 50
