WITH flagged AS (
    SELECT *, (created_at - lag(created_at) OVER history <= INTERVAL 30 MINUTES) IS NOT TRUE AS is_start
    FROM (SELECT DISTINCT user_id, created_at, id FROM event_target)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at, id)
), assigned AS (
    SELECT *, max(created_at) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY created_at, id) AS started_at
    FROM flagged
)
SELECT user_id, started_at, max(created_at) AS ended_at, count(*) AS event_count FROM assigned GROUP BY ALL
