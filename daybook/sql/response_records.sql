-- The records of the usable responses, in the shape of source_records.
SELECT file_name, dt, source_table, position, record -> 'fields' AS fields, record ->> 'id' AS record_id,
       fields ->> 'ID' AS id, fields ->> 'CREATED_AT' AS created_at, fields ->> 'DEVICE_ID' AS device_id,
       fields ->> 'IP_ADDRESS' AS ip_address, fields ->> 'USER_ID' AS user_id, fields ->> 'UUID' AS uuid,
       fields ->> 'EVENT_TYPE' AS event_type,
       if(source_table = 'app_events', fields ->> 'PLATFORM', NULL) AS platform,
       if(source_table = 'app_events', fields ->> 'DEVICE_TYPE', NULL) AS device_type,
       if(source_table = 'app_events', NULL, fields ->> 'USER_EMAIL') AS user_email,
       if(source_table = 'app_events', fields ->> 'EVENT_PROPERTIES', fields ->> 'METADATA') AS payload
FROM (
    SELECT file_name, dt, source_table, unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(doc, '$.records[*]') AS items FROM ({{response_files}}) WHERE usable)
)
