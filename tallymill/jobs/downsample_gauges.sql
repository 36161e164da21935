WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
)
SELECT resolution, site_id, metric_id, date_trunc(resolution, observed_at) AS period_start,
    count(*) AS point_count,
    sum(metric_value)::DECIMAL(28, 3) AS value_sum,
    min(metric_value) AS low_value,
    max(metric_value) AS high_value,
    arg_min(metric_value, observed_at) AS opening_value,
    arg_max(metric_value, observed_at) AS closing_value
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS resolution FROM points)
JOIN metric_defs USING (metric_id)
WHERE metric_kind = 'gauge' AND (metric_value < min_value OR metric_value > max_value) IS NOT TRUE
GROUP BY ALL
