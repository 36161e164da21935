WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), targets AS (
    SELECT site_id, metric_id, date_trunc('month', target_month)::DATE AS metric_month,
        target_value, coalesce(weight, 1) AS importance, higher_is_better
    FROM metric_targets JOIN metric_defs USING (metric_id)
    WHERE site_id IS NOT NULL AND target_month IS NOT NULL AND metric_kind = 'flow'
    QUALIFY target_value IS NOT NULL AND importance >= 1 AND row_number() OVER (
        PARTITION BY site_id, metric_id, metric_month
        ORDER BY set_at DESC NULLS LAST, target_id DESC
    ) = 1
), progress AS (
    SELECT DISTINCT t.*, observed_at::DATE AS metric_day,
        sum(metric_value) OVER (
            PARTITION BY t.site_id, t.metric_id, metric_month ORDER BY observed_at::DATE
        )::DECIMAL(28, 3) AS month_to_date
    FROM targets t
    JOIN points p ON p.site_id = t.site_id AND p.metric_id = t.metric_id
        AND date_trunc('month', observed_at) = metric_month
)
SELECT site_id, metric_id, metric_day, target_value, month_to_date,
    month_to_date::DOUBLE / day(metric_day) * day(last_day(metric_day)) AS projected_value,
    (month_to_date * day(last_day(metric_day)) - target_value * day(metric_day))
        * if(NOT higher_is_better, -1, 1) >= 0 AS on_track
FROM progress
