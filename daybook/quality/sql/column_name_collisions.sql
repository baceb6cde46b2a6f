WITH documents AS (
    SELECT record_id AS owner, try_cast(metadata AS JSON) AS doc FROM web_events
), per_record AS (
    SELECT owner, name, list(DISTINCT array_to_string(path, '.')) AS own
    FROM ({{json_members}})
    WHERE kind <> 'OBJECT'
    GROUP BY ALL
)
SELECT 'meta_' || name AS column_name, list_sort(list_distinct(flatten(list(own)))) AS spellings,
       count(*) AS record_count, count(*) FILTER (len(own) > 1) AS clash_count
FROM per_record
GROUP BY name
HAVING len(spellings) > 1
