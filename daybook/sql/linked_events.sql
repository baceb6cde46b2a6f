-- The event sequence of the table target.
SELECT id AS event_id, user_id, lag(id) OVER history AS event_previous_id, lead(id) OVER history AS event_next_id
FROM target
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY created_at NULLS LAST, id)
