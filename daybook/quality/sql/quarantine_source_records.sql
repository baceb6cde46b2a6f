FROM (
    SELECT source_table, record_id,
           unnest([
               if(id IS NULL, 'null_id', NULL), if(created_at IS NULL, 'bad_time', NULL),
               if(bad_json, 'bad_json', NULL), if(bad_session_id, 'bad_session_id', NULL),
               if(bad_from_background, 'bad_from_background', NULL), if(too_long, 'too_long', NULL)
           ]) AS reason,
           id, stored_at
    FROM ({{conformed_sources}})
)
WHERE reason IS NOT NULL
