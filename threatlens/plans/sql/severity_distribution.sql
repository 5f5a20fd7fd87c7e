SELECT severity, count(*) AS n FROM threat_reports GROUP BY ALL
