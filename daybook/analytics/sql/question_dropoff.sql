WITH answers AS (
    SELECT ep_session_id, ep_questiontype,
           row_number() OVER (PARTITION BY ep_session_id ORDER BY created_at DESC, ep_questiontype DESC) = 1
           AND NOT EXISTS (
               FROM event_target AS later
               WHERE later.ep_session_id = answer.ep_session_id AND later.event_type = 'quote_view'
                 AND later.created_at > answer.created_at
           ) AS is_drop
    FROM event_target AS answer
    WHERE ep_session_id IS NOT NULL AND created_at IS NOT NULL AND ep_questiontype IS NOT NULL
)
SELECT ep_questiontype, count(DISTINCT ep_session_id) AS session_count,
       count(*) FILTER (is_drop) AS dropped_count, dropped_count / session_count AS drop_rate
FROM answers
GROUP BY ep_questiontype
