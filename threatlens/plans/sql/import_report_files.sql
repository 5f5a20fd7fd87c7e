WITH files AS (
    SELECT file_name, if(json_valid(content), content, 'null') AS document,
           json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]')) AS is_good,
           json_extract(document, '$[*]') AS items
    FROM report_files
), items AS (
    SELECT file_name, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no FROM files WHERE is_good
)
SELECT file_name, item_no, 'ok' AS status, item ->> 'report_id' AS report_id,
       CASE WHEN regexp_full_match(item ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(item ->> 'timestamp' AS TIMESTAMP) END AS reported_at,
       item ->> 'title' AS title, item ->> 'text' AS text, item ->> 'category' AS category,
       CASE WHEN json_type(item, '$.labels') = 'ARRAY' THEN coalesce(array_to_string(item ->> '$.labels[*]', ','), '') END AS labels,
       item ->> 'severity' AS severity,
       CASE WHEN json_type(item, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (item ->> 'confidence')::DOUBLE END AS confidence,
       item ->> 'source' AS source, item ->> 'tlp' AS tlp
FROM items
UNION ALL BY NAME
SELECT file_name, 0 AS item_no, 'bad_file' AS status FROM files WHERE NOT is_good
