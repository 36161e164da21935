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
), targets AS (
    SELECT site_id, metric_id, date_trunc('month', target_month)::DATE AS metric_month,
        target_value, coalesce(weight, 1) AS importance, higher_is_better
    FROM metric_targets JOIN metric_defs USING (metric_id)
    WHERE site_id IS NOT NULL AND target_month IS NOT NULL AND metric_kind = 'flow'
    QUALIFY target_value IS NOT NULL AND importance >= 1 AND row_number() OVER (
        PARTITION BY site_id, metric_id, metric_month
        ORDER BY set_at DESC NULLS LAST, target_id DESC
    ) = 1
), outcomes AS (
    SELECT *,
        if(NOT higher_is_better, total_value <= target_value, total_value >= target_value) AS met
    FROM targets LEFT JOIN monthly USING (site_id, metric_id, metric_month)
)
SELECT site_id, metric_month,
    count(*) AS target_count,
    count(*) FILTER (met) AS met_count,
    count(*) FILTER (total_value IS NULL) AS unreported_count,
    sum(if(met, importance, 0)) / sum(importance) AS score
FROM outcomes
GROUP BY ALL
