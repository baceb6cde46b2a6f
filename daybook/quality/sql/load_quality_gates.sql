SELECT check_name, observed, (observed > 0) = wants_rows AS passed
FROM (VALUES
    ('staging_not_empty', true, (SELECT count(*) FROM event_inc)),
    ('target_not_empty', true, (SELECT count(*) FROM event_target)),
    ('increment_in_target', true, (SELECT count(*) FROM event_target SEMI JOIN event_inc USING (id))),
    ('sequence_not_empty', true, (SELECT count(user_id) FROM event_target)),
    ('increment_complete', false, (SELECT count(*) FROM event_inc ANTI JOIN event_target USING (id))),
    ('staging_id_filled', false, (SELECT count(*) FROM event_inc WHERE id IS NULL)),
    ('target_id_unique', false, (SELECT count(*) FROM (SELECT id FROM event_target GROUP BY id HAVING count(*) > 1)))
) AS checks(check_name, wants_rows, observed)
