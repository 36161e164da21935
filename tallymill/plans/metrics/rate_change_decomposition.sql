WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), daily AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, sum(metric_value) AS day_value
    FROM points
    GROUP BY ALL
), monthly AS (
    SELECT m.metric_id, date_trunc('month', n.metric_day)::DATE AS metric_month, n.site_id,
        sum(n.day_value) AS above, sum(d.day_value) AS below
    FROM metric_defs m
    JOIN daily n ON n.metric_id = m.metric_id
    JOIN daily d ON d.metric_id = m.per_metric_id
        AND d.site_id = n.site_id AND d.metric_day = n.metric_day
    GROUP BY ALL
), rated AS (
    SELECT *, above::DOUBLE / below AS rate,
        (sum(above) OVER whole)::DOUBLE / nullif(sum(below) OVER whole, 0) AS overall
    FROM monthly
    WINDOW whole AS (PARTITION BY metric_id, metric_month)
), staying AS (
    SELECT a.metric_id, a.metric_month, b.overall AS previous_ratio, a.overall AS ratio,
        b.rate AS old_rate, b.below::DOUBLE / sum(b.below) OVER whole AS old_weight,
        a.rate AS new_rate, a.below::DOUBLE / sum(a.below) OVER whole AS new_weight
    FROM rated a
    JOIN rated b ON b.site_id = a.site_id AND b.metric_id = a.metric_id
        AND b.metric_month = a.metric_month - INTERVAL 1 MONTH
    WHERE a.below > 0 AND b.below > 0
    WINDOW whole AS (PARTITION BY a.metric_id, a.metric_month)
)
SELECT metric_id, metric_month, count(*) AS site_count, previous_ratio, ratio,
    sum((new_rate - old_rate) * (new_weight + old_weight) / 2) AS rate_effect,
    sum((new_weight - old_weight) * (new_rate + old_rate) / 2) AS mix_effect,
    ratio - previous_ratio - rate_effect - mix_effect AS turnover_effect
FROM staying
GROUP BY metric_id, metric_month, previous_ratio, ratio
