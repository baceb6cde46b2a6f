WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', created_at)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM event_target
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(week) FROM active) - cohort_week) // 7))::INTEGER AS week_number
    FROM active
    GROUP BY cohort_week
)
SELECT grid.cohort_week, week_number, cohort_size, count(user_id) AS active_users,
       count(user_id) / cohort_size AS retention
FROM grid
LEFT JOIN active ON active.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * week_number
GROUP BY grid.cohort_week, week_number, cohort_size
