SELECT file_name, count(position) AS record_count, count(*) FILTER (malformed) AS bad_count,
       min(position) FILTER (malformed) AS first_bad_position, bad_count = 0 AS accepted
FROM ({{response_files}})
LEFT JOIN ({{conformed_responses}}) USING (file_name)
WHERE usable
GROUP BY file_name
