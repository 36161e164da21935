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
), shares AS (
    SELECT *, total_value::DOUBLE / sum(total_value) OVER rivals AS share,
        (sum(total_value) OVER ascending)::DOUBLE / sum(total_value) OVER rivals AS share_so_far,
        count(*) OVER rivals - row_number() OVER ascending < count(*) OVER rivals / 10 AS in_top
    FROM monthly
    WHERE total_value > 0
    WINDOW rivals AS (PARTITION BY metric_id, metric_month),
        ascending AS (PARTITION BY metric_id, metric_month ORDER BY total_value, site_id)
)
SELECT metric_id, metric_month, count(*) AS site_count,
    sum(total_value)::DECIMAL(28, 3) AS total_value,
    sum(share) FILTER (in_top) AS top_tenth_share,
    -- One minus twice the area under the Lorenz curve.
    1 - avg(2 * share_so_far - share) AS gini,
    sum(share * share) AS herfindahl
FROM shares
GROUP BY ALL
