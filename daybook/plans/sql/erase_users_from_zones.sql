WITH files AS (
    SELECT file_name, body, doc, status <> 'corrupt' AND json_type(doc, '$.records') = 'ARRAY' AS has_list
    FROM ({{response_files}})
), zones AS (
    SELECT 'raw' AS zone, file_name, item ->> '$.fields.ID' AS id, item ->> '$.fields.USER_ID' AS user_id,
           item ->> '$.fields.USER_EMAIL' AS user_email
    FROM (SELECT file_name, unnest(json_extract(doc, '$.records[*]')) AS item FROM files WHERE has_list)
    UNION ALL SELECT 'processed', NULL, id, user_id, user_email FROM processed_events
    UNION ALL SELECT 'staging', NULL, id, user_id, user_email FROM event_inc
    UNION ALL SELECT 'quarantine', NULL, id, user_id, user_email FROM quarantined_records
    UNION ALL SELECT 'target', NULL, id, user_id, user_email FROM event_target
), marked AS (
    SELECT *, ends_with(
        {{clean_email}}, '@staff.example'
    ) IS TRUE AS matches
    FROM zones
), erased AS (
    SELECT DISTINCT user_id FROM marked WHERE matches AND user_id <> ''
)
SELECT * EXCLUDE (matches) FROM marked WHERE NOT matches AND (user_id IN (FROM erased)) IS NOT TRUE
UNION ALL
SELECT 'raw_other', file_name, NULL, NULL, NULL
FROM files
WHERE has_list IS NOT TRUE AND NOT contains(lower(body), '@staff.example')
  AND NOT EXISTS (FROM erased WHERE contains(body, '"' || user_id || '"'))
