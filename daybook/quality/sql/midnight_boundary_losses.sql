SELECT source_table, event_time::DATE AS day, count(*) FILTER (event_time > event_time::DATE) AS open_count,
       count(*) AS closed_count, closed_count - open_count AS lost_count
FROM ({{timed_sources}})
WHERE event_time IS NOT NULL
GROUP BY source_table, day
