WITH target AS (
    SELECT id, user_id, created_at FROM event_target WHERE created_at::DATE IS DISTINCT FROM DATE '2021-05-02'
    UNION ALL
    SELECT id, user_id, created_at FROM ({{conformed_sources}}) WHERE loadable AND extracted_day = '2021-05-02'
)
{{linked_events}}
