WITH texts AS (
    SELECT * EXCLUDE (created_at, ep_session_id, ep_from_background)
    FROM (SELECT dt, {{event_columns}} FROM processed_events)
), counted(dt, rule, column_name, violation_count) AS (
    SELECT dt, 'not_null', 'id', count(*) - count(id) FROM processed_events GROUP BY dt
    UNION ALL
    SELECT dt, 'unique', 'id', count(id) - count(DISTINCT id) FROM processed_events GROUP BY dt
    UNION ALL
    SELECT dt, 'on_day', 'created_at', count(*) FILTER (created_at::DATE IS DISTINCT FROM dt)
    FROM processed_events
    GROUP BY dt
    UNION ALL
    SELECT dt, 'max_length', name, count(*) FILTER (strlen(value) > 256)
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (dt)))
    GROUP BY dt, name
)
FROM counted WHERE violation_count > 0
