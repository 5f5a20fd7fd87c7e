WITH texts AS (
    SELECT delivery_id AS id, trim(regexp_replace(coalesce(text, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS text
    FROM report_feed
), protected AS (
    SELECT DISTINCT id, unnest(range(start_pos + 1, end_pos + 1)) AS i, true AS keeps_case FROM ${_ioc_spans}
), characters AS (
    SELECT id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS i
    FROM (SELECT id, string_split(text, '') AS letters FROM texts)
), cleaned AS (
    SELECT id AS delivery_id, string_agg(if(keeps_case, letter, lower(letter)), '' ORDER BY i) AS cleaned_text
    FROM characters LEFT JOIN protected USING (id, i)
    GROUP BY id
)
SELECT delivery_id, cleaned_text, len(regexp_extract_all(cleaned_text, '[^ ]+'))::INT AS token_count,
       coalesce(n, 0)::INT AS ioc_count
FROM cleaned LEFT JOIN (SELECT delivery_id, count(*) AS n FROM ${extract_iocs} GROUP BY ALL) USING (delivery_id)
