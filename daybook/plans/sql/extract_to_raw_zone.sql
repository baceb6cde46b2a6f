SELECT source_table, record_id, event_time::DATE AS dt, id, created_at, user_id, event_type, payload
FROM ({{timed_sources}})
WHERE event_time > dt AND dt BETWEEN '2021-05-01' AND '2021-05-31'
