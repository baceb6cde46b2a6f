WITH RECURSIVE steps AS (
    SELECT DISTINCT ep_session_id, created_at, event_type
    FROM event_target
    WHERE ep_session_id IS NOT NULL AND created_at IS NOT NULL AND event_type IS NOT NULL
), matched(ep_session_id, pattern, matched_at) AS (
    SELECT ep_session_id, [event_type], min(created_at) FROM steps GROUP BY ALL
    UNION ALL
    SELECT ep_session_id, list_append(pattern, event_type), min(created_at)
    FROM matched
    JOIN steps USING (ep_session_id)
    WHERE created_at > matched_at AND len(pattern) < 5
    GROUP BY ALL
)
SELECT pattern, count(*) AS session_count, count(*) / (SELECT count(DISTINCT ep_session_id) FROM steps) AS support
FROM matched
WHERE len(pattern) > 1
GROUP BY pattern
HAVING 20 * count(*) >= (SELECT count(DISTINCT ep_session_id) FROM steps)
