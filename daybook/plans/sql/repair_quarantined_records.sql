WITH latest AS (
    FROM record_corrections
    QUALIFY 1 = row_number() OVER (PARTITION BY quarantine_id ORDER BY corrected_at DESC, correction_id DESC)
), corrected AS (
    SELECT latest.*, source_table FROM latest JOIN quarantined_records USING (quarantine_id)
    UNION ALL BY NAME
    FROM quarantined_records WHERE quarantine_id NOT IN (SELECT quarantine_id FROM latest)
), records AS (
    SELECT * REPLACE (
        if(source_table = 'app_events', platform, NULL) AS platform,
        if(source_table = 'app_events', device_type, NULL) AS device_type,
        if(source_table = 'app_events', NULL, user_email) AS user_email
    )
    FROM corrected
)
SELECT quarantine_id, correction_id,
       CASE WHEN NOT loadable THEN 'broken'
            WHEN id IN (SELECT id FROM event_target) THEN 'duplicate'
            WHEN quarantine_id > min(quarantine_id) OVER (PARTITION BY id, loadable) THEN 'duplicate'
            ELSE 'loaded' END AS outcome,
       [reason FOR reason IN [
           if(bad_from_background, 'bad_from_background', NULL), if(bad_json, 'bad_json', NULL),
           if(bad_session_id, 'bad_session_id', NULL), if(created_at IS NULL, 'bad_time', NULL),
           if(id IS NULL, 'null_id', NULL), if(too_long, 'too_long', NULL)
       ] IF reason IS NOT NULL] AS reasons,
       id, user_id, created_at
FROM ({{conformed_records}})
