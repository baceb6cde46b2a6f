SELECT source_table, stored_at::DATE AS stored_day, count(*) AS record_count,
       count(*) - count(id) AS null_id_count, count(*) - count(event_time) AS bad_time_count,
       count(*) FILTER (bad_json) AS bad_json_count,
       count(*) FILTER (id IS NULL OR event_time IS NULL OR bad_json) AS broken_count,
       50 * broken_count > record_count AS alert
FROM (SELECT *, payload IS NOT NULL AND NOT is_object AS bad_json FROM ({{timed_sources}}))
GROUP BY source_table, stored_day
