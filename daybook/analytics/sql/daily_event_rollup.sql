SELECT CASE grouping(event_date, event_source, event_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'source' WHEN 3 THEN 'day' ELSE 'all' END AS level,
       event_date, event_source, event_type,
       count(*) AS row_count, count(DISTINCT id) AS event_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, created_at::DATE AS event_date FROM event_target WHERE created_at IS NOT NULL)
GROUP BY ROLLUP (event_date, event_source, event_type)
HAVING count(*) > 0
