WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), changes AS (
    SELECT site_id, changed_at, if(op = 'delete', NULL, territory) AS territory
    FROM site_changes
    WHERE op IN ('insert', 'update', 'delete') AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, changed_at ORDER BY received_at DESC, change_id DESC
    ) = 1
)
SELECT territory, metric_id, date_trunc('month', observed_at)::DATE AS metric_month,
    count(*) AS point_count,
    count(DISTINCT p.site_id) AS site_count,
    sum(metric_value)::DECIMAL(28, 3) AS total_value
FROM points p
JOIN metric_defs USING (metric_id)
ASOF LEFT JOIN changes c ON c.site_id = p.site_id AND c.changed_at <= p.observed_at
WHERE metric_kind = 'flow'
GROUP BY ALL
