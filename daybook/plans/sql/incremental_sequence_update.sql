WITH signed AS (
    SELECT *, -1 AS sign FROM (WITH target AS (FROM event_target) {{linked_events}})
    UNION ALL
    SELECT *, 1 FROM (WITH target AS ({{target_after_increment}}) {{linked_events}})
)
SELECT event_id, user_id, event_previous_id, event_next_id, sum(sign)::BIGINT AS copies_change
FROM signed
GROUP BY ALL
HAVING copies_change <> 0
