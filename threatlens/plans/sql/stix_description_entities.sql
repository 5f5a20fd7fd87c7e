WITH texts AS (SELECT object_id AS id, object_type, description AS text FROM ${stix_objects})
SELECT id AS object_id, object_type, entity_subtype, start_pos, end_pos, entity_value
FROM ${_mentions} JOIN texts USING (id)
