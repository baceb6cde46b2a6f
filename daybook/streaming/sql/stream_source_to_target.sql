SELECT event_source, record_id, id, created_at, created_at::DATE AS event_date, user_id, event_type, ep_session_id
FROM ({{conformed_sources}})
WHERE loadable
