WITH dated AS (
    SELECT id, event_source, created_at::DATE AS day FROM event_target
), grid AS (
    SELECT day, unnest(['APP', 'WEB']) AS event_source
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
), counted AS (
    SELECT day, event_source, count(id) AS row_count
    FROM grid LEFT JOIN dated USING (day, event_source)
    GROUP BY ALL
)
SELECT *, (median(row_count) OVER week_before)::BIGINT AS baseline,
       CASE WHEN 2 * row_count < baseline THEN 'low' WHEN 2 * row_count > 3 * baseline THEN 'high'
            ELSE 'normal' END AS verdict
FROM counted
WINDOW week_before AS (PARTITION BY event_source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week_before = 7
