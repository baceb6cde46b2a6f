SELECT user_id, created_at, count(DISTINCT id) AS id_count, count(*) AS row_count,
       min(id) AS first_id, max(id) AS last_id
FROM event_target
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
