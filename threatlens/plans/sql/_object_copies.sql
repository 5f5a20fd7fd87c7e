WITH copies AS (
    SELECT *, entry ->> '$.id' AS object_id, entry ->> '$.type' AS object_type, entry ->> '$.name' AS name,
           entry ->> '$.description' AS description,
           try_cast(regexp_extract(entry ->> '$.modified', '^(.{10}T.{8,})Z$', 1) AS TIMESTAMP) AS modified,
           regexp_extract(entry ->> '$.pattern', '^\[(.*) = ''([^'']+)''\]$', ['path', 'value']) AS comparison
    FROM (SELECT fetch_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS i FROM ${_bundles})
)
SELECT *,
       CASE comparison.path WHEN 'ipv4-addr:value' THEN 'ipv4' WHEN 'domain-name:value' THEN 'domain'
                            WHEN 'file:hashes.''SHA-256''' THEN 'sha256' END AS ioc_type,
       if(ioc_type IS NULL, NULL, comparison.value) AS ioc_value,
       row_number() OVER (PARTITION BY object_id ORDER BY modified DESC NULLS LAST, fetch_id DESC, i DESC) = 1 AS is_current
FROM copies
WHERE object_id IS NOT NULL AND object_type IS NOT NULL
