WITH incomplete AS (
    SELECT dt FROM ({{response_files}}) GROUP BY dt, source_table HAVING NOT bool_or(usable)
), replayed AS (
    FROM ({{conformed_responses}})
    WHERE loadable AND created_at::DATE = dt AND dt BETWEEN '2021-04-30' AND '2021-05-05' AND dt NOT IN (FROM incomplete)
)
SELECT id, created_at, device_id, user_id, event_type, event_source, false AS reloaded
FROM event_target
WHERE (created_at::DATE IN (SELECT dt FROM replayed)) IS NOT TRUE
UNION ALL
SELECT id, created_at, device_id, user_id, event_type, event_source, true FROM replayed
