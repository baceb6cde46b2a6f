SELECT {{event_columns}}, insert_dtime, count(*) OVER (PARTITION BY id) - 1 AS removed_count
FROM event_target
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_dtime DESC, {{event_columns}}) = 1
