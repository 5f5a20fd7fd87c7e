WITH checked AS (
    SELECT delivery_id, report_id,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast("timestamp" AS TIMESTAMP) END AS reported_at,
           CASE WHEN report_id IS NULL THEN 'missing_id'
                WHEN "timestamp" IS NOT NULL AND reported_at IS NULL THEN 'bad_timestamp' END AS reason
    FROM report_feed
)
SELECT delivery_id, report_id, reported_at,
       coalesce(reason, if(delivery_id = max(delivery_id) OVER (PARTITION BY report_id, reason), 'accepted', 'superseded')) AS status
FROM checked
