SELECT report_id, "timestamp" AS reported_at, title, text, category,
       CASE WHEN labels IS NOT NULL THEN coalesce(array_to_string(labels, ','), '') END AS labels,
       severity, confidence, source, tlp
FROM threat_reports
