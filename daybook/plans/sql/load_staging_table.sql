SELECT {{event_columns}} FROM processed_events WHERE dt = '2021-04-27' AND {{fits_table}}
