WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), sorted AS (
    SELECT metric_id, date_trunc('month', observed_at)::DATE AS metric_month, site_id,
        count(*) AS point_count, list_sort(list(metric_value)) AS ascending
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'gauge'
    GROUP BY metric_id, metric_month, ROLLUP (site_id)
)
SELECT metric_id, metric_month, site_id, point_count,
    ascending[(50 * point_count + 99) // 100] AS p50,
    ascending[(90 * point_count + 99) // 100] AS p90,
    ascending[(99 * point_count + 99) // 100] AS p99
FROM sorted
