WITH conformed AS ({{conformed_sources}}), counted AS (
    SELECT day, count(extracted_day) AS record_count, count(*) FILTER (NOT loadable) AS rejected_count,
           count(user_id) FILTER (loadable) AS with_user
    FROM (SELECT range::DATE AS day FROM range(DATE '2021-05-01', DATE '2021-06-01', INTERVAL 1 DAY))
    LEFT JOIN conformed ON extracted_day = day
    GROUP BY day
), stored AS (
    SELECT created_at::DATE AS day, count(*) AS old_rows, count(user_id) AS old_with_user FROM event_target GROUP BY day
)
SELECT day, record_count, rejected_count,
       CASE WHEN record_count = 0 THEN 'empty'
            WHEN rejected_count * 100 > record_count * 3 THEN 'stopped' ELSE 'loaded' END AS status,
       if(status = 'loaded', record_count - rejected_count, coalesce(old_rows, 0)) AS target_rows,
       if(status = 'loaded', with_user, coalesce(old_with_user, 0)) AS sequence_rows
FROM counted
LEFT JOIN stored USING (day)
