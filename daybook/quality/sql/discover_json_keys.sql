WITH documents AS (
    SELECT struct_pack(source_table, record_id, stored_at) AS owner, try_cast(payload AS JSON) AS doc
    FROM ({{source_records}})
)
SELECT owner.source_table, array_to_string(path, '/') AS key_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT owner) AS record_count,
       min(owner.stored_at)::DATE AS first_day, max(owner.stored_at)::DATE AS last_day
FROM ({{json_members}})
WHERE kind <> 'OBJECT' OR text = '{}'
GROUP BY ALL
