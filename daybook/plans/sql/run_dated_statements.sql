WITH target AS (FROM event_target WHERE created_at < '2021-04-15')
{{linked_events}}
