WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), daily AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, sum(metric_value) AS day_value
    FROM points
    GROUP BY ALL
), paired AS (
    SELECT m.metric_id, date_trunc('month', n.metric_day)::DATE AS metric_month, n.site_id,
        n.day_value AS above, d.day_value AS below
    FROM metric_defs m
    JOIN daily n ON n.metric_id = m.metric_id
    JOIN daily d ON d.metric_id = m.per_metric_id
        AND d.site_id = n.site_id AND d.metric_day = n.metric_day
)
SELECT metric_id, metric_month, site_id,
    count(*) AS paired_days,
    sum(above)::DECIMAL(28, 3) AS numerator,
    sum(below)::DECIMAL(28, 3) AS denominator,
    sum(above)::DOUBLE / nullif(sum(below), 0)::DOUBLE AS ratio
FROM paired
GROUP BY metric_id, metric_month, ROLLUP (site_id)
