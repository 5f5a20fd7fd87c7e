WITH nodes AS (SELECT * FROM ${stix_objects}), edges AS (
    SELECT object_id AS relationship_id, entry ->> 'relationship_type' AS relationship_type,
           entry ->> 'source_ref' AS source_ref, entry ->> 'target_ref' AS target_ref
    FROM ${_object_copies}
    WHERE is_current AND object_type = 'relationship'
)
SELECT relationship_id, relationship_type, source_ref, source.object_type AS source_type, source.name AS source_name,
       target_ref, target.object_type AS target_type, target.name AS target_name,
       source.object_id IS NULL OR target.object_id IS NULL AS is_dangling
FROM edges LEFT JOIN nodes AS source ON source.object_id = source_ref LEFT JOIN nodes AS target ON target.object_id = target_ref
