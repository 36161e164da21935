WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), steps AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, metric_value,
        lag(metric_value) OVER (PARTITION BY site_id, metric_id ORDER BY observed_at) AS previous
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'counter' AND metric_value >= 0
)
SELECT site_id, metric_id, metric_day,
    count(*) AS step_count,
    count(*) FILTER (metric_value < previous) AS reset_count,
    sum(metric_value - if(metric_value < previous, 0, previous))::DECIMAL(28, 3) AS increase
FROM steps
WHERE previous IS NOT NULL
GROUP BY ALL
