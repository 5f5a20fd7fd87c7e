SELECT report_feed.*, reported_at
FROM report_feed JOIN ${validate_reports} USING (delivery_id)
WHERE status = 'accepted'
