SELECT *, lag(id) OVER alike AS previous_id,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap_micros
FROM (SELECT DISTINCT device_id, event_type, ep_screen, meta_page_path, created_at, id FROM event_target)
WHERE device_id <> '' AND event_type IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY device_id, event_type, ep_screen, meta_page_path ORDER BY created_at, id)
QUALIFY previous_id <> id AND gap_micros <= 1000000
