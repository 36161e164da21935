WITH on_time AS (
    SELECT DISTINCT event_id, user_id, lower(trim(event_name, ' ')) AS name, occurred_at, amount
    FROM usage_events
    WHERE user_id IS NOT NULL AND received_at BETWEEN occurred_at AND occurred_at + INTERVAL 1 HOUR
)
SELECT c.event_id AS cart_event_id, c.user_id, c.occurred_at AS cart_at,
    p.event_id AS purchase_event_id, p.occurred_at AS purchased_at, p.amount,
    p.event_id IS NULL AS is_abandoned
FROM (FROM on_time WHERE name = 'cart') c
LEFT JOIN (FROM on_time WHERE name = 'purchase') p ON p.user_id = c.user_id
    AND p.occurred_at > c.occurred_at AND p.occurred_at <= c.occurred_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.occurred_at, p.event_id) = 1
