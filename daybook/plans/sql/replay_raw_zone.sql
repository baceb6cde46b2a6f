WITH target AS (FROM ({{conformed_responses}}) WHERE loadable AND created_at::DATE = dt)
{{linked_events}}
