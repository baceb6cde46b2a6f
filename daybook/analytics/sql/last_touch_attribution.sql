WITH pieces AS (
    SELECT user_id, created_at AS touched_at, string_split(regexp_replace(meta_page_search, '^\?', ''), '&') AS parts
    FROM event_target
), touches AS (
    SELECT user_id, touched_at,
           translate([part FOR part IN parts IF starts_with(part, 'utm_source=')][1][12:],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS channel
    FROM pieces
), purchases AS (
    SELECT DISTINCT user_id, created_at, id
    FROM event_target
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT purchases.*, channel, touched_at
FROM purchases
LEFT JOIN touches
    ON touches.user_id = purchases.user_id AND channel <> ''
   AND touched_at BETWEEN created_at - INTERVAL 720 HOURS AND created_at
QUALIFY row_number() OVER (PARTITION BY purchases.user_id, created_at, id ORDER BY touched_at DESC, channel) = 1
