WITH documents AS (SELECT record_id AS owner, try_cast(metadata AS JSON) AS doc FROM web_events)
SELECT owner AS record_id, 'meta_' || name AS column_name, first(text ORDER BY form, path) AS value
FROM ({{json_members}})
WHERE kind NOT IN ('NULL', 'OBJECT')
GROUP BY ALL
