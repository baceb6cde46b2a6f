SELECT user_id, created_at, id AS event_id,
       lag(id) OVER history AS event_previous_id, lead(id) OVER history AS event_next_id
FROM (SELECT DISTINCT user_id, created_at, id FROM event_target WHERE user_id IS NOT NULL)
WINDOW history AS (PARTITION BY user_id ORDER BY created_at NULLS LAST, id)
