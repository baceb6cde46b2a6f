-- The records of both sources, with their JSON text as payload.
SELECT 'app_events' AS source_table, * RENAME (event_properties AS payload) FROM app_events
UNION ALL BY NAME
SELECT 'web_events' AS source_table, * RENAME (metadata AS payload) FROM web_events
