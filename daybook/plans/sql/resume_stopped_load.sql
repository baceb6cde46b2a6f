WITH target AS (
    SELECT id, user_id, created_at FROM event_target AS stored
    WHERE NOT EXISTS (FROM processed_events WHERE dt = stored.created_at::DATE)
    UNION ALL
    SELECT id, user_id, created_at FROM processed_events WHERE created_at::DATE = dt AND {{fits_table}}
)
SELECT created_at::DATE AS event_date, count(*) AS row_count, count(DISTINCT id) AS id_count,
       count(user_id) AS sequence_rows
FROM target
GROUP BY ALL
