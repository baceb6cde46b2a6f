WITH target AS (FROM event_target)
{{linked_events}}
