SELECT report_id, (row_number() OVER (ORDER BY reported_at DESC NULLS LAST, report_id))::INT AS place,
       shown.* EXCLUDE (report_id), created_at
FROM ${export_reports} AS shown JOIN threat_reports USING (report_id)
QUALIFY place <= 100
