WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
)
SELECT site_id, metric_id, observed_at::DATE AS metric_day,
    count(*) AS point_count, min(metric_value) AS low_value, max(metric_value) AS high_value,
    CASE metric_kind
        WHEN 'flow' THEN sum(metric_value)::DOUBLE
        WHEN 'gauge' THEN avg(metric_value)
        ELSE arg_max(metric_value, observed_at)::DOUBLE
    END AS day_value
FROM points JOIN sites USING (site_id) JOIN metric_defs USING (metric_id)
WHERE metric_kind IN ('flow', 'gauge', 'counter')
    AND coalesce(metric_value >= min_value, true)
    AND coalesce(metric_value <= max_value, true)
GROUP BY site_id, metric_id, metric_day, metric_kind
