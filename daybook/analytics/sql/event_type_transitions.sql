SELECT event_type AS from_type, next_type AS to_type, count(*) AS pair_count,
       count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share,
       avg(micros_to_next) / 1e6 AS mean_gap_seconds
FROM ({{user_steps}})
WHERE next_type IS NOT NULL
GROUP BY event_type, next_type
