SELECT severity, n, 100 * n / sum(n) OVER () AS percentage,
       (row_number() OVER (ORDER BY n DESC, severity NULLS LAST))::INT AS place
FROM ${severity_distribution}
