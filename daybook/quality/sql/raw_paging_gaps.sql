WITH files AS (
    SELECT *, doc ->> 'offset' AS token FROM ({{response_files}})
), judged AS (
    SELECT *, NOT EXISTS (
        FROM files AS later
        WHERE later.usable AND later.dt = page.dt AND later.source_table = page.source_table
          AND later.request_offset = page.token
    ) AS is_open
    FROM files AS page
), ids AS (
    SELECT dt, source_table, count(DISTINCT record_id) AS ids FROM ({{response_records}}) GROUP BY ALL
)
SELECT dt, source_table, count(*) AS file_count, count(*) FILTER (usable) AS usable_count,
       coalesce(max(ids), 0) AS record_count,
       count(DISTINCT token) FILTER (usable AND is_open) AS open_tokens,
       open_tokens = 0 AND bool_or(usable AND request_offset IS NULL) AS complete
FROM judged
LEFT JOIN ids USING (dt, source_table)
GROUP BY dt, source_table
