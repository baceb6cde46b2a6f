SELECT user_id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT id) AS event_count,
       count(DISTINCT created_at::DATE) AS active_days, count(DISTINCT nullif(device_id, '')) AS device_count,
       first(email ORDER BY created_at DESC NULLS LAST, email) FILTER (email IS NOT NULL) AS latest_email,
       first(platform ORDER BY created_at DESC NULLS LAST, platform) FILTER (platform <> '') AS latest_platform,
       list(DISTINCT event_source ORDER BY event_source) AS sources
FROM (SELECT *, {{clean_email}} AS email FROM event_target)
WHERE user_id IS NOT NULL
GROUP BY user_id
