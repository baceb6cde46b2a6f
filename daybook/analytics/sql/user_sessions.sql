WITH numbered AS (
    SELECT *, count(*) FILTER (position = 1 OR micros_since_previous > 30 * 60e6)
                  OVER (PARTITION BY user_id ORDER BY position) AS session_number
    FROM ({{user_steps}})
)
SELECT user_id, session_number, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS event_count, arg_min(id, position) AS first_event_id, arg_max(id, position) AS last_event_id,
       arg_min(event_type, position) AS first_type, arg_max(event_type, position) AS last_type
FROM numbered
GROUP BY ALL
