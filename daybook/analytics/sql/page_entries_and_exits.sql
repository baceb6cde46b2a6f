WITH hits AS (
    SELECT meta_page_path,
           (created_at - lag(created_at) OVER in_order <= INTERVAL 30 MINUTES) IS NOT TRUE AS is_entry,
           (lead(created_at) OVER in_order - created_at <= INTERVAL 30 MINUTES) IS NOT TRUE AS is_exit
    FROM (SELECT DISTINCT device_id, created_at, id, meta_page_path FROM event_target)
    WHERE device_id <> '' AND created_at IS NOT NULL AND meta_page_path IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY created_at, id, meta_page_path)
)
SELECT meta_page_path, count(*) AS hit_count, count(*) FILTER (is_entry) AS entry_count,
       count(*) FILTER (is_exit) AS exit_count, count(*) FILTER (is_entry AND is_exit) AS bounce_count
FROM hits
GROUP BY meta_page_path
