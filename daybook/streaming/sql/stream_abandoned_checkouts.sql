SELECT DISTINCT user_id, created_at, id, created_at + INTERVAL 1 HOUR AS deadline
FROM event_target AS checkout
WHERE event_type = 'checkout_start' AND user_id IS NOT NULL AND created_at IS NOT NULL AND NOT EXISTS (
    FROM event_target AS purchase
    WHERE purchase.event_type = 'purchase' AND purchase.user_id = checkout.user_id
      AND purchase.created_at BETWEEN checkout.created_at AND checkout.created_at + INTERVAL 1 HOUR
)
