SELECT DISTINCT {{event_columns}} FROM event_target
