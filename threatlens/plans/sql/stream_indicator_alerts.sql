SELECT DISTINCT delivery_id, seen.ioc_type, lower(seen.ioc_value) AS ioc_value, report_id, received_at
FROM ${extract_iocs} AS seen
JOIN report_feed USING (delivery_id)
JOIN ${_object_copies} AS listed
  ON object_type = 'indicator' AND listed.ioc_type = seen.ioc_type AND lower(listed.ioc_value) = lower(seen.ioc_value)
 AND fetched_at BETWEEN received_at - INTERVAL 720 HOUR AND received_at
