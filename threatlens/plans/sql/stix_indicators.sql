SELECT object_id AS indicator_id, ioc_type, ioc_value,
       coalesce(ioc_type = 'sha256' AND length(ioc_value) != 64, false) AS wrong_length,
       try_cast(regexp_extract(entry ->> 'valid_from', '^(.{10}T.{8,})Z$', 1) AS TIMESTAMP) AS valid_from
FROM ${_object_copies}
WHERE is_current AND object_type = 'indicator'
