SELECT report_id, entity_type, count(*) FILTER (NOT is_added) AS n_earlier, count(*) FILTER (is_added) AS n_added
FROM (
    SELECT report_id, entity_type, false AS is_added FROM extracted_entities
    UNION ALL
    SELECT report_id, entity_type, true FROM ${_accepted} JOIN ${extract_entities} USING (delivery_id)
)
GROUP BY ALL
