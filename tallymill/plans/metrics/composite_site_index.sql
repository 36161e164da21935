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
), standings AS (
    SELECT *, cume_dist() OVER (
        PARTITION BY metric_id, metric_month
        ORDER BY if(NOT higher_is_better, -total_value, total_value)
    ) AS standing
    FROM monthly JOIN metric_defs USING (metric_id)
)
SELECT site_id, metric_month, count(*) AS metric_count,
    first(metric_id ORDER BY standing DESC, metric_id) AS best_metric_id,
    first(metric_id ORDER BY standing, metric_id) AS worst_metric_id,
    100 * avg(standing) AS site_index
FROM standings
GROUP BY ALL
