WITH links AS (
    SELECT id, created_at, 'user:' || nullif(user_id, '') AS a, 'device:' || nullif(device_id, '') AS b
    FROM event_target
)
SELECT id AS event_id, identity, lag(id) OVER history AS event_previous_id, lead(id) OVER history AS event_next_id
FROM links
JOIN ({{least_connected_nodes}}) ON node = coalesce(a, b)
WINDOW history AS (PARTITION BY identity ORDER BY created_at NULLS LAST, id)
