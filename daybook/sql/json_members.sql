-- Every value at any depth of the JSON objects in documents(owner, doc), without entering lists.
WITH RECURSIVE walk AS (
    SELECT owner, []::VARCHAR[] AS path, doc AS value FROM documents WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT owner, list_append(walk.path, member.key), member.value
    FROM walk, json_each(walk.value) AS member
    WHERE json_type(walk.value) = 'OBJECT'
)
SELECT owner, path, json_type(value) AS kind, value ->> '$' AS text,
       replace(lower(array_to_string(path, '_')), '.', '_') AS name,
       CASE WHEN len(path) > 1 THEN 0 WHEN contains(path[1], '.') THEN 1 ELSE 2 END AS form
FROM walk
WHERE len(path) > 0
