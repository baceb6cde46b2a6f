WITH arrived AS (
    SELECT extracted_day AS day, count(*) FILTER (stored_at >= '2021-05-04 00:15:00') AS new_records,
           count(*) AS rows_after
    FROM ({{conformed_sources}})
    WHERE loadable AND stored_at < '2021-05-05 00:15:00' AND day BETWEEN '2021-05-01' AND '2021-05-04'
    GROUP BY day
)
SELECT day, new_records, (SELECT count(*) FROM event_target WHERE created_at::DATE = day) AS rows_before,
       rows_after
FROM arrived
WHERE new_records > 0
