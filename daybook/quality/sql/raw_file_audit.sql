SELECT file_name, dt, source_table, status,
       if(usable, json_array_length(doc, '$.records'), NULL)::BIGINT AS record_count,
       CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error'
            WHEN json_type(doc, '$.error.type') = 'VARCHAR' THEN doc ->> '$.error.type' END AS error_type
FROM ({{response_files}})
