SELECT date_trunc('hour', ts) AS window_start, event_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    sum(value) FILTER (isfinite(value)) AS value_sum,
    max(value) FILTER (isfinite(value)) AS value_max
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
