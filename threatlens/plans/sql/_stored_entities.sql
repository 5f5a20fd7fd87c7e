SELECT report_id, entity_type, entity_subtype, value, "timestamp" AS reported_at, category, severity, source, tlp
FROM ${_entities} JOIN threat_reports USING (report_id)
