WITH runs AS (
    SELECT user_id, list(event_type) OVER (history ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS types,
           max(micros_to_next) OVER (history ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS longest_pause
    FROM ({{user_steps}})
    WINDOW history AS (PARTITION BY user_id ORDER BY position)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, types))::INTEGER AS path_rank,
       types[1] AS type_1, types[2] AS type_2, types[3] AS type_3, types[4] AS type_4,
       count(*) AS occurrence_count, count(DISTINCT user_id) AS user_count
FROM runs
WHERE len(types) = 4 AND longest_pause <= 30 * 60e6
GROUP BY types
QUALIFY path_rank <= 100
