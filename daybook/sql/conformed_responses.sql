-- The records of the usable responses as conformed_records.
WITH records AS ({{response_records}}) FROM ({{conformed_records}})
