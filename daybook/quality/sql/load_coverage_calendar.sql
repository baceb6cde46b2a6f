WITH grid AS (
    SELECT day, unnest(['APP', 'WEB']) AS event_source
    FROM (SELECT unnest(generate_series(DATE '2021-03-01', DATE '2021-05-31', INTERVAL 1 DAY))::DATE AS day)
)
SELECT day, event_source, count(id) AS row_count, count(id) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT insert_dtime) AS load_count, max(insert_dtime) AS last_loaded_at, count(id) = 0 AS missing
FROM grid
LEFT JOIN (SELECT *, created_at::DATE AS day FROM event_target) USING (day, event_source)
GROUP BY ALL
