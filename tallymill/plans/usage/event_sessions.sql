WITH paused AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM paused
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    sum(value) FILTER (isfinite(value)) AS value_sum
FROM numbered
GROUP BY user_id, session_no
