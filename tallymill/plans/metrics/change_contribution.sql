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
), earlier AS (
    SELECT site_id, metric_id, (metric_month + INTERVAL 1 MONTH)::DATE AS metric_month,
        total_value AS earlier_value
    FROM monthly
), changes AS (
    SELECT site_id, metric_id, metric_month,
        coalesce(total_value, 0) - coalesce(earlier_value, 0) AS change,
        CASE
            WHEN earlier_value IS NULL THEN 'started'
            WHEN total_value IS NULL THEN 'stopped'
            WHEN change > 0 THEN 'up'
            WHEN change < 0 THEN 'down'
            ELSE 'flat'
        END AS movement,
        sum(change) OVER whole AS whole_change
    FROM monthly FULL JOIN earlier USING (site_id, metric_id, metric_month)
    WINDOW whole AS (PARTITION BY metric_id, metric_month)
    QUALIFY count(total_value) OVER whole > 0 AND count(earlier_value) OVER whole > 0
)
SELECT metric_id, metric_month, movement,
    count(*) AS site_count,
    sum(change)::DECIMAL(28, 3) AS change_value,
    sum(change)::DOUBLE / nullif(max(whole_change), 0)::DOUBLE AS change_share,
    first(site_id ORDER BY abs(change) DESC, site_id) AS top_site_id
FROM changes
GROUP BY ALL
