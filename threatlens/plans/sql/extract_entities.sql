WITH texts AS (SELECT delivery_id AS id, text FROM report_feed)
SELECT id AS delivery_id, * EXCLUDE (id) FROM ${_mentions}
