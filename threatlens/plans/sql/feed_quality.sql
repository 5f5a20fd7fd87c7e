WITH listed AS (SELECT list(category) AS names FROM categories), checks AS (
    SELECT received_at::DATE AS day, unnest([
        {field: 'timestamp', missing: "timestamp" IS NULL, invalid: reported_at IS NULL},
        {field: 'text', missing: text IS NULL, invalid: regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]*')},
        {field: 'category', missing: category IS NULL, invalid: NOT list_contains((FROM listed), category)},
        {field: 'labels', missing: labels IS NULL,
         invalid: len(labels) = 0 OR list_count(labels) < len(labels) OR NOT list_has_all((FROM listed), labels)},
        {field: 'confidence', missing: confidence IS NULL, invalid: confidence NOT BETWEEN 0 AND 1},
        {field: 'severity', missing: severity IS NULL, invalid: severity NOT IN ('critical', 'high', 'medium', 'low', 'informational')},
        {field: 'source', missing: source IS NULL, invalid: source NOT IN ('OSINT', 'SIGINT', 'HUMINT', 'TECHINT', 'PARTNER')},
        {field: 'tlp', missing: tlp IS NULL, invalid: tlp NOT IN ('WHITE', 'GREEN', 'AMBER', 'RED')}
    ], recursive := true)
    FROM report_feed JOIN ${validate_reports} USING (delivery_id)
)
SELECT day, field, count(*) AS n_rows, count(*) FILTER (missing) AS n_null, count(*) FILTER (invalid AND NOT missing) AS n_invalid
FROM checks
GROUP BY ALL
