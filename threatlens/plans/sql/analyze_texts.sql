WITH entities AS (
    SELECT delivery_id,
           max(entity_values) FILTER (entity_type = 'threat_actors') AS threat_actors,
           max(entity_values) FILTER (entity_type = 'malware') AS malware,
           max(entity_values) FILTER (entity_type = 'mitre_techniques') AS mitre_techniques,
           max(entity_values) FILTER (entity_type = 'iocs') AS entity_iocs
    FROM ${entity_summary} GROUP BY ALL
), listings AS (
    SELECT delivery_id, string_agg(ioc_type || '=' || ioc_value, ', ' ORDER BY ioc_type, ioc_value) AS indicators
    FROM ${extract_iocs} GROUP BY ALL
), rankings AS (
    SELECT delivery_id, string_agg(category, ',' ORDER BY probability DESC, label_index) AS ranking
    FROM ${score_labels} JOIN categories USING (category) GROUP BY ALL
)
SELECT delivery_id, threat_actors, malware, mitre_techniques, entity_iocs, indicators, predicted_labels, confidence, ranking
FROM ${predict_labels}
JOIN rankings USING (delivery_id) LEFT JOIN entities USING (delivery_id) LEFT JOIN listings USING (delivery_id)
