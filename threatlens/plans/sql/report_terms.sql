WITH texts AS (SELECT report_id AS id, text FROM threat_reports)
SELECT id AS report_id, term, n_words, tf FROM ${_terms}
