WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), reports AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, metric_value
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow' AND metric_value >= 0
), days AS (
    SELECT metric_id, metric_day, sum(metric_value)::DECIMAL(28, 3) AS day_total,
        count(DISTINCT site_id) AS reporting_sites
    FROM reports GROUP BY ALL
)
SELECT d.*, w.day_total AS week_before_total,
    (
        SELECT count(DISTINCT site_id) FROM reports r
        WHERE r.metric_id = d.metric_id AND r.metric_day BETWEEN d.metric_day - 7 AND d.metric_day
    ) - d.reporting_sites AS missing_sites
FROM days d LEFT JOIN days w ON w.metric_id = d.metric_id AND w.metric_day = d.metric_day - 7
