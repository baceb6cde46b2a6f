SELECT id, created_at, device_id, user_id, event_type, event_source, false AS reloaded
FROM event_target
WHERE (created_at::DATE BETWEEN '2021-05-01' AND '2021-05-31') IS NOT TRUE
UNION ALL
SELECT id, created_at, device_id, user_id, event_type, event_source, true
FROM ({{conformed_sources}})
WHERE loadable AND extracted_day BETWEEN '2021-05-01' AND '2021-05-31'
