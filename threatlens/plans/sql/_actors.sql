SELECT report_id, value AS actor FROM ${_entities} WHERE entity_subtype = 'threat_actor'
