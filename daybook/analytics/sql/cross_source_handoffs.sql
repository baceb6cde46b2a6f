SELECT user_id, created_at AS switched_at, id AS to_event_id, event_source AS to_source,
       lag(id) OVER history AS from_event_id, lag(event_source) OVER history AS from_source,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER history) AS gap_micros
FROM (SELECT DISTINCT user_id, created_at, id, event_source FROM event_target)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY created_at, id, event_source)
QUALIFY from_source <> to_source AND gap_micros <= 3600e6
