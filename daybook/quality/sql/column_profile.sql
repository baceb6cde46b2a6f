WITH cells AS (
    SELECT *, column_name NOT IN ('created_at', 'ep_session_id', 'ep_from_background') AS is_text
    FROM (SELECT event_source AS source, COLUMNS(*)::VARCHAR FROM event_target)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{event_columns}}))
)
SELECT source AS event_source, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       if(is_text, max(strlen(value)), NULL) AS max_bytes
FROM cells
GROUP BY source, column_name, is_text
