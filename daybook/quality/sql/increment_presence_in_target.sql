SELECT *, target_rows > 0 AS present
FROM (
    SELECT id, count(*) AS increment_rows,
           (SELECT count(*) FROM event_target WHERE event_target.id = event_inc.id) AS target_rows
    FROM event_inc
    WHERE id IS NOT NULL
    GROUP BY id
)
