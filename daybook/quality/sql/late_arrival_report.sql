SELECT source_table, event_time::DATE AS day, count(*) AS record_count,
       count(*) FILTER (stored_at > event_time::DATE + INTERVAL '1 day 15 minutes') AS late_count,
       count(*) FILTER (stored_at < event_time) AS early_count,
       max(epoch_us(stored_at) - epoch_us(event_time)) AS max_delay_micros
FROM ({{timed_sources}})
WHERE event_time IS NOT NULL
GROUP BY ALL
