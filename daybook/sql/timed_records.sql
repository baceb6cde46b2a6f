-- The table records with event_time, its created_at in UTC or null, and is_object for its payload.
SELECT *, if(source_table = 'app_events', 'APP', 'WEB') AS event_source,
       json_type(try_cast(payload AS JSON)) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       CASE WHEN regexp_full_match(
           created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(try_cast(
           if(regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)$'), created_at, created_at || 'Z') AS TIMESTAMPTZ
       ))) END AS event_time
FROM records
