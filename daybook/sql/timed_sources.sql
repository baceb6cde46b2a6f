-- Both sources as timed_records.
WITH records AS ({{source_records}}) FROM ({{timed_records}})
