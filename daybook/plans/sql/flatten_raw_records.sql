WITH documents AS (SELECT struct_pack(file_name, position) AS owner, fields AS doc FROM ({{response_records}}))
SELECT owner.file_name, owner.position, name AS column_name, first(text ORDER BY form, path) AS value
FROM ({{json_members}})
WHERE kind NOT IN ('NULL', 'OBJECT')
GROUP BY ALL
