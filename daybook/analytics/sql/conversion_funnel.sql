WITH RECURSIVE steps(step_number, event_type) AS (
    VALUES (1, 'quote_start'), (2, 'quote_view'), (3, 'checkout_start'), (4, 'purchase')
), reached(step_number, user_id, started_at, reached_at) AS (
    SELECT 1, user_id, min(created_at), min(created_at)
    FROM event_target
    WHERE event_type = 'quote_start' AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT steps.step_number, user_id, started_at, min(created_at)
    FROM reached
    JOIN steps ON steps.step_number = reached.step_number + 1
    JOIN event_target USING (user_id, event_type)
    WHERE created_at > reached_at AND created_at <= started_at + INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT step_number, event_type, count(user_id) AS user_count,
       avg(epoch_us(reached_at) - epoch_us(started_at)) / 1e6 AS mean_seconds_from_start
FROM steps
LEFT JOIN reached USING (step_number)
GROUP BY ALL
