SELECT created_at::DATE AS event_date, count(*) AS row_count, count(DISTINCT id) AS id_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       max(insert_dtime) AS last_insert_dtime
FROM event_target
WHERE {{fits_table}}
GROUP BY ALL
