WITH hits AS (
    SELECT user_id, lower(trim(event_name, ' ')) AS step, occurred_at
    FROM usage_events
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
), attempts AS (
    SELECT user_id, occurred_at::DATE AS start_day, min(occurred_at) AS viewed_at
    FROM hits WHERE step = 'view' GROUP BY ALL
), carts AS (
    SELECT a.*, min(h.occurred_at) AS carted_at
    FROM attempts a
    LEFT JOIN hits h ON h.user_id = a.user_id AND h.step = 'cart'
        AND h.occurred_at > a.viewed_at AND h.occurred_at <= a.viewed_at + INTERVAL 24 HOUR
    GROUP BY ALL
), purchases AS (
    SELECT c.*, min(h.occurred_at) AS bought_at
    FROM carts c
    LEFT JOIN hits h ON h.user_id = c.user_id AND h.step = 'purchase'
        AND h.occurred_at > c.carted_at AND h.occurred_at <= c.viewed_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT start_day, count(*) AS viewers, count(carted_at) AS cart_users, count(bought_at) AS buyers,
    count(bought_at) / count(*) AS conversion_rate,
    avg(epoch_us(bought_at) - epoch_us(viewed_at)) / 1e6 AS mean_seconds
FROM purchases
GROUP BY ALL
