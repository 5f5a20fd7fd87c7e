WITH training AS (SELECT report_id FROM ${holdout_split} WHERE subset = 'train'), chosen AS (
    SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS term_count
    FROM ${report_terms} JOIN training USING (report_id)
    GROUP BY term
    HAVING doc_freq BETWEEN 2 AND 0.95 * (SELECT count(*) FROM training)
    ORDER BY term_count DESC, term
    LIMIT 10000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, term_count,
       ln((1 + (SELECT count(*) FROM training)) / (1 + doc_freq)) + 1 AS idf
FROM chosen
