SELECT {{event_columns}}
FROM processed_events
ANTI JOIN event_target USING (id)
WHERE {{fits_table}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, {{event_columns}}) = 1
