SELECT fetch_id, if(is_bundle, 'ok', 'bad_bundle') AS status, n_objects, n_objects - count(object_id) AS n_skipped,
       count(*) FILTER (is_current AND object_type != 'relationship') AS n_nodes,
       count(*) FILTER (is_current AND object_type = 'relationship') AS n_edges
FROM (SELECT fetch_id, is_bundle, len(entries) AS n_objects FROM ${_bundles}) LEFT JOIN ${_object_copies} USING (fetch_id)
GROUP BY fetch_id, is_bundle, n_objects
