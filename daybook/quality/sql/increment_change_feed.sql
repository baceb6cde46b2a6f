WITH sides AS (
    FROM (
        SELECT false AS is_new, {{event_columns}} FROM event_target
        UNION ALL
        SELECT true, {{event_columns}} FROM event_inc
    )
    WHERE created_at::DATE = '2021-04-30' AND id IS NOT NULL
), per_id AS (
    SELECT id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           count(DISTINCT (is_new, {{event_columns}})) = 2 * count(DISTINCT ({{event_columns}})) AS is_same
    FROM sides
    GROUP BY id
), one_sided AS (
    SELECT event, name
    FROM (SELECT id AS event, COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR name IN ({{event_columns}}))
    GROUP BY event, name, value
    HAVING count(DISTINCT is_new) = 1
)
SELECT id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN is_same THEN 'same' ELSE 'changed' END AS change,
       old_rows, new_rows,
       list_sort(array(
           SELECT DISTINCT name FROM one_sided WHERE event = id AND old_rows > 0 AND new_rows > 0
       )) AS changed_columns
FROM per_id
