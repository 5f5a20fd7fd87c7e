SELECT panel, day, entity_type, name, n, avg_confidence
FROM (
    SELECT 'classifications' AS panel, top_category AS name, n, avg_confidence FROM ${classification_summary}
    UNION ALL BY NAME
    SELECT 'severity' AS panel, severity AS name, n FROM ${severity_distribution}
    UNION ALL BY NAME
    SELECT 'timeline' AS panel, day, category AS name, n FROM ${timeline}
    UNION ALL BY NAME
    SELECT 'entities' AS panel, entity_type, entity_value AS name, occurrences AS n FROM ${top_entities}
)
