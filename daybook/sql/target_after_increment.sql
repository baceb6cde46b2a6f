-- The event table once the staged increment has replaced 2021-04-30.
SELECT {{event_columns}}, false AS from_increment
FROM event_target
WHERE created_at::DATE IS DISTINCT FROM DATE '2021-04-30'
UNION ALL
SELECT {{event_columns}}, true FROM event_inc WHERE created_at::DATE = DATE '2021-04-30' AND {{fits_table}}
