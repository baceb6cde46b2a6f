-- Every landed response with its parsed body and its status.
SELECT *,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN json_type(doc, '$.error') <> 'NULL' THEN 'error'
            WHEN json_type(doc, '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
            WHEN json_array_length(doc, '$.records') = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       status IN ('ok', 'empty') AS usable
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM raw_responses)
