WITH daily AS (
    SELECT site_id, occurred_at::DATE AS service_day,
        count(DISTINCT event_id) AS event_count,
        count(DISTINCT event_id)
            FILTER (lower(trim(event_name, ' ')) = 'error' OR latency_ms > 1000) AS bad_count
    FROM usage_events
    WHERE site_id IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, bad_count / event_count / 0.05 AS burn_rate,
    sum(bad_count) OVER seven_days / sum(event_count) OVER seven_days / 0.05 AS burn_rate_7d
FROM daily
WINDOW seven_days AS (PARTITION BY site_id ORDER BY service_day RANGE INTERVAL 6 DAY PRECEDING)
