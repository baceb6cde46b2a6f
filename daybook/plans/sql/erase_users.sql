WITH marked AS (SELECT *, ends_with({{clean_email}}, '@staff.example') IS TRUE AS is_match FROM event_target)
SELECT id, created_at, device_id, user_id, event_source, user_email
FROM marked
ANTI JOIN (SELECT user_id FROM marked WHERE is_match AND user_id <> '') USING (user_id)
WHERE NOT is_match
