WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), monthly AS (
    SELECT site_id, metric_id, date_trunc('month', observed_at)::DATE AS metric_month,
        sum(metric_value)::DECIMAL(28, 3) AS total_value
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow'
    GROUP BY ALL
), totals AS (
    SELECT *, sum(total_value) OVER (PARTITION BY metric_id, metric_month) AS whole FROM monthly
)
SELECT a.metric_id, a.metric_month, count(*) AS site_count,
    sum(a.total_value)::DECIMAL(28, 3) AS like_value,
    sum(b.total_value)::DECIMAL(28, 3) AS previous_like_value,
    (a.whole - b.whole)::DOUBLE / nullif(abs(b.whole), 0) AS total_growth,
    (like_value - previous_like_value)::DOUBLE / nullif(abs(previous_like_value), 0) AS like_growth
FROM totals a
JOIN totals b ON b.site_id = a.site_id AND b.metric_id = a.metric_id
    AND b.metric_month = a.metric_month - INTERVAL 1 MONTH
GROUP BY a.metric_id, a.metric_month, a.whole, b.whole
