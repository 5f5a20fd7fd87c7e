SELECT ioc_type, if(ioc_type = 'url', ioc_value, lower(ioc_value)) AS ioc_value, count(DISTINCT delivery_id) AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id
FROM ${extract_iocs} JOIN report_feed USING (delivery_id)
WHERE ioc_type != 'mitre_technique'
GROUP BY 1, 2
