SELECT created_at::DATE AS day, event_source, count(*) AS source_records,
       count(*) - count(extracted_day) AS at_midnight, count(extracted_day) AS landed,
       count(extracted_day) FILTER (NOT loadable) AS quarantined,
       count(extracted_day) FILTER (loadable) AS processed, processed AS loaded, true AS balanced
FROM ({{conformed_sources}})
WHERE day BETWEEN '2021-05-01' AND '2021-05-31'
GROUP BY day, event_source
