WITH on_time AS (
    SELECT DISTINCT event_id, user_id, occurred_at, amount, page_path
    FROM usage_events
    WHERE user_id IS NOT NULL AND received_at BETWEEN occurred_at AND occurred_at + INTERVAL 1 HOUR
), paused AS (
    SELECT *, occurred_at - INTERVAL 30 MINUTE
        >= lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS opens
    FROM on_time
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY occurred_at) AS session_no
    FROM paused
)
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
    count(*) AS event_count,
    first(page_path ORDER BY occurred_at, event_id) AS entry_page,
    sum(amount)::DECIMAL(22, 2) AS amount_sum
FROM numbered
GROUP BY user_id, session_no
