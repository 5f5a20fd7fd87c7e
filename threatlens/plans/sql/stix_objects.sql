SELECT object_id, object_type, name, description, entry ->> 'created_by_ref' AS created_by_ref, modified,
       array_to_string(coalesce(
           try_cast(entry -> 'threat_actor_types' AS VARCHAR[]),
           try_cast(entry -> 'malware_types' AS VARCHAR[]),
           try_cast(entry -> 'indicator_types' AS VARCHAR[])
       ), ',') AS subtypes,
       entry ->> 'sophistication' AS sophistication, entry ->> 'resource_level' AS resource_level,
       entry ->> 'primary_motivation' AS primary_motivation, try_cast(entry ->> 'is_family' AS BOOLEAN) AS is_family,
       try_cast(regexp_extract(entry ->> 'first_seen', '^(.{10}T.{8,})Z$', 1) AS TIMESTAMP) AS first_seen,
       array_to_string(try_cast(entry -> 'goals' AS VARCHAR[]), ',') AS goals,
       [link ->> 'external_id' FOR link IN json_extract(entry, '$.external_references[*]')
        IF (link ->> 'source_name') = 'mitre-attack'][1] AS technique_id
FROM ${_object_copies}
WHERE is_current AND object_type != 'relationship'
