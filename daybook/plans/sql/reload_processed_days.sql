SELECT {{event_columns}}, false AS reloaded
FROM event_target
WHERE (created_at::DATE BETWEEN '2021-04-20' AND '2021-04-29') IS NOT TRUE
UNION ALL
SELECT {{event_columns}}, true
FROM processed_events
WHERE dt BETWEEN '2021-04-20' AND '2021-04-29' AND created_at::DATE = dt AND {{fits_table}}
