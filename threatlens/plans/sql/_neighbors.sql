WITH links AS (SELECT * FROM ${_links} SEMI JOIN threat_reports USING (report_id))
SELECT DISTINCT a.report_id, b.report_id AS neighbor FROM links AS a JOIN links AS b USING (indicator)
