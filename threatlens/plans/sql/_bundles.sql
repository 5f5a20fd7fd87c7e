SELECT fetch_id, fetched_at, coalesce((document ->> '$.type') = 'bundle', false) AS is_bundle,
       if(is_bundle, json_extract(document, '$.objects[*]'), []) AS entries
FROM (SELECT DISTINCT fetch_id, fetched_at, if(json_valid(body), body, '{}') AS document FROM stix_bundles)
