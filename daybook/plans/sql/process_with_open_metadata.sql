WITH kept AS MATERIALIZED (
    FROM ({{conformed_responses}}) WHERE NOT malformed
), cells AS (
    WITH documents AS (SELECT owner, doc FROM kept WHERE event_source = 'WEB')
    SELECT owner, 'meta_' || name AS column_name, first(text ORDER BY form, path) AS value
    FROM ({{json_members}})
    WHERE kind NOT IN ('NULL', 'OBJECT')
    GROUP BY ALL
), listed AS (
    SELECT owner, list(column_name ORDER BY column_name) AS names, list(value ORDER BY column_name) AS texts
    FROM cells
    GROUP BY owner
)
SELECT dt, event_source, id, created_at, coalesce(names, []) AS meta_names, coalesce(texts, []) AS meta_values
FROM kept
LEFT JOIN listed USING (owner)
