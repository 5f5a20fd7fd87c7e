SELECT object_id, object_type, name, description, fetch_id, count(DISTINCT fetch_id) OVER (PARTITION BY object_id) AS n_bundles
FROM ${_object_copies}
QUALIFY is_current
