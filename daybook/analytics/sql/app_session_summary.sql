SELECT ep_session_id, first(user_id ORDER BY created_at, user_id) FILTER (user_id <> '') AS user_id,
       min(created_at) AS started_at, max(created_at) AS ended_at,
       count(DISTINCT id) AS event_count, count(DISTINCT ep_screen) AS screen_count,
       first(ep_screen ORDER BY created_at, ep_screen) FILTER (ep_screen IS NOT NULL) AS entry_screen,
       first(ep_screen ORDER BY created_at DESC, ep_screen) FILTER (ep_screen IS NOT NULL) AS exit_screen,
       bool_or(ep_from_background IS TRUE) AS from_background
FROM event_target
WHERE ep_session_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ep_session_id
