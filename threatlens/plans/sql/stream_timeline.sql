SELECT reported_at::DATE AS day, category, count(*) AS n FROM ${_accepted} WHERE reported_at IS NOT NULL GROUP BY ALL
