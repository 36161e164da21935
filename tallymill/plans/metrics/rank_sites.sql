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
), ranked AS (
    SELECT metric_id, metric_month, site_id, total_value,
        rank() OVER (
            rivals ORDER BY if(NOT higher_is_better, total_value, -total_value)
        ) AS site_rank,
        total_value::DOUBLE / nullif(sum(total_value) OVER rivals, 0)::DOUBLE AS site_share
    FROM monthly JOIN metric_defs USING (metric_id)
    WINDOW rivals AS (PARTITION BY metric_id, metric_month)
)
SELECT this.*, earlier.site_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.metric_id = this.metric_id AND earlier.site_id = this.site_id
    AND earlier.metric_month = this.metric_month - INTERVAL 1 MONTH
WHERE this.site_rank <= 10
