SELECT entity_subtype, value AS ioc_value, count(DISTINCT report_id) AS n_reports, min(received_at) AS first_received_at
FROM (
    SELECT report_id, received_at, entity_subtype, lower(entity_value) AS value
    FROM ${_accepted} JOIN ${ioc_mentions} USING (delivery_id)
)
ANTI JOIN (SELECT entity_subtype, lower(entity_value) AS value FROM extracted_entities) USING (entity_subtype, value)
GROUP BY ALL
