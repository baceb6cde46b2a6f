SELECT record_id, id, created_at, device_id, ip_address, user_id, uuid, event_type, platform, device_type,
       event_source, ep_questiontype, ep_session_id, ep_screen, ep_from_background, ep_label
FROM ({{conformed_sources}})
WHERE source_table = 'app_events' AND NOT malformed
