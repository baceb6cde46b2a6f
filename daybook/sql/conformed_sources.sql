-- Both sources as conformed_records.
WITH records AS ({{source_records}}) FROM ({{conformed_records}})
