WITH RECURSIVE points AS (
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
), subtrees (top_id, site_id) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT t.top_id, s.site_id FROM subtrees t JOIN sites s ON s.parent_site_id = t.site_id
)
SELECT top_id AS site_id, metric_id, metric_month,
    max(total_value) FILTER (m.site_id = top_id) AS own_value,
    sum(total_value)::DECIMAL(28, 3) AS tree_value,
    count(*) AS reporting_sites
FROM subtrees t JOIN monthly m ON m.site_id = t.site_id
GROUP BY ALL
