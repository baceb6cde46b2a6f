SELECT {{event_columns}}, insert_dtime
FROM event_target
WHERE (created_at::DATE BETWEEN '2021-04-05' AND '2021-04-10') IS NOT TRUE
