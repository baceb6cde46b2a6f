WITH dwells AS (
    SELECT ep_screen, epoch_us(lead(created_at) OVER in_order) - epoch_us(created_at) AS micros
    FROM (SELECT DISTINCT ep_session_id, created_at, id, ep_screen FROM event_target)
    WHERE ep_session_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY ep_session_id ORDER BY created_at, id, ep_screen NULLS LAST)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY ep_screen ORDER BY micros) AS reached,
           count(*) OVER (PARTITION BY ep_screen) AS total
    FROM dwells
    WHERE ep_screen IS NOT NULL AND micros IS NOT NULL
)
SELECT ep_screen, count(*) AS dwell_count, avg(micros) AS mean_micros,
       min(micros) FILTER (reached * 2 >= total) AS median_micros,
       min(micros) FILTER (reached * 10 >= total * 9) AS p90_micros
FROM ranked
GROUP BY ep_screen
