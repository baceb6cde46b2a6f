WITH found AS (
    SELECT id,
           min(meta_page_referrer) FILTER (strlen(meta_page_referrer) <= 256) AS meta_page_referrer,
           min(meta_browser_language) FILTER (strlen(meta_browser_language) <= 256) AS meta_browser_language
    FROM processed_events
    GROUP BY id
)
SELECT id, created_at, event_source, insert_dtime, meta_page_referrer, meta_browser_language
FROM event_target
LEFT JOIN found USING (id)
