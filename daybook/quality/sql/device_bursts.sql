WITH sized AS (
    SELECT *, count(*) OVER (
        PARTITION BY device_id ORDER BY epoch_us(created_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS burst
    FROM (SELECT DISTINCT device_id, created_at, id FROM event_target)
    WHERE device_id <> '' AND created_at IS NOT NULL
)
SELECT device_id, max(burst) AS peak_count, first(created_at ORDER BY burst DESC, created_at) AS peak_at,
       count(*) AS event_count
FROM sized
GROUP BY device_id
HAVING peak_count >= 30
