WITH zone AS (
    SELECT dt AS day, {{event_columns}} FROM processed_events
), stored AS (
    SELECT created_at::DATE AS day, {{event_columns}} FROM event_target
), pairs AS (
    FROM zone INTERSECT ALL FROM stored
), counted AS (
    SELECT day,
           (SELECT count(*) FROM zone WHERE zone.day = days.day) AS processed_rows,
           (SELECT count(*) FROM stored WHERE stored.day = days.day) AS target_rows,
           (SELECT count(*) FROM pairs WHERE pairs.day = days.day) AS matched_rows
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM zone) AS days
)
SELECT *, processed_rows - matched_rows AS only_processed, target_rows - matched_rows AS only_target,
       only_processed + only_target = 0 AS in_sync
FROM counted
