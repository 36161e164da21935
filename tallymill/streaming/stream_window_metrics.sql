WITH on_time AS (
    SELECT DISTINCT event_id, event_name, occurred_at, amount, latency_ms
    FROM usage_events
    WHERE received_at BETWEEN occurred_at AND occurred_at + INTERVAL 1 HOUR
)
SELECT time_bucket(INTERVAL 15 MINUTE, occurred_at) - to_minutes(minutes_back) AS window_start,
    lower(trim(event_name, ' ')) AS event_name,
    count(*) AS event_count,
    sum(amount)::DECIMAL(22, 2) AS amount_sum,
    max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM on_time)
GROUP BY ALL
