WITH active AS (
    SELECT DISTINCT user_id, created_at::DATE AS seen, min(created_at::DATE) OVER (PARTITION BY user_id) AS joined
    FROM event_target
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (joined = day) AS new_users
FROM (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active)
LEFT JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
