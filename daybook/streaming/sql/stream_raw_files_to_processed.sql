SELECT file_name, dt, event_source, id, created_at, user_id, device_id, event_type
FROM ({{conformed_responses}})
WHERE NOT malformed
