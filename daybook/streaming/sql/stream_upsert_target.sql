SELECT id, event_source, record_id, stored_at, event_time AS created_at, user_id, ip_address, event_type
FROM ({{timed_sources}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stored_at DESC, record_id DESC, event_source DESC) = 1
