SELECT date_trunc('hour', event_time) AS hour_start, event_source, event_type, count(*) AS event_count,
       count(*) - count(user_id) AS anonymous_count
FROM ({{timed_sources}})
WHERE stored_at <= event_time + INTERVAL 24 HOURS
GROUP BY ALL
