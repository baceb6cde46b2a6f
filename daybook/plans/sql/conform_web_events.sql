SELECT record_id, id, created_at, device_id, ip_address, user_id, uuid, event_type, event_source, user_email,
       meta_browser_user_agent, meta_page_origin, meta_page_path, meta_page_title, meta_page_url,
       meta_page_search
FROM ({{conformed_sources}})
WHERE source_table = 'web_events' AND NOT malformed
