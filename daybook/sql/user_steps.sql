-- Each user's distinct, dated and typed events with their position and neighbours.
SELECT *, row_number() OVER history AS position,
       lag(event_type) OVER history AS previous_type,
       lead(event_type) OVER history AS next_type,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER history) AS micros_since_previous,
       epoch_us(lead(created_at) OVER history) - epoch_us(created_at) AS micros_to_next
FROM (SELECT DISTINCT user_id, created_at, id, event_type FROM event_target)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND event_type IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY created_at, id, event_type)
