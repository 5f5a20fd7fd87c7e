SELECT "timestamp"::DATE AS day, category, count(*) AS n FROM threat_reports GROUP BY ALL
