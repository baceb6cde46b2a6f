SELECT id, count(*) AS row_count, count(DISTINCT ({{event_columns}})) AS version_count,
       count(DISTINCT insert_dtime) AS load_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM event_target
GROUP BY id
HAVING row_count > 1
