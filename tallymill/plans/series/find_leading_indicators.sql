WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), days AS (
    SELECT site_id, metric_id, observed_at::DATE AS day,
        if(metric_kind = 'flow', sum(metric_value)::DOUBLE, avg(metric_value)) AS value
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind IN ('flow', 'gauge')
        AND (metric_value < min_value OR metric_value > max_value) IS NOT TRUE
    GROUP BY site_id, metric_id, day, metric_kind
), changes AS (
    SELECT site_id, metric_id, d.day, d.value - w.value AS change
    FROM days d JOIN days w USING (site_id, metric_id)
    WHERE w.day = d.day - 7
), per_site AS (
    SELECT site_id, l.metric_id AS lead_metric_id, f.metric_id AS follow_metric_id,
        (f.day - l.day)::INTEGER AS lag_days, count(*) AS pairs, corr(l.change, f.change) AS correlation
    FROM changes l JOIN changes f USING (site_id)
    WHERE l.metric_id <> f.metric_id AND f.day BETWEEN l.day AND l.day + 6
    GROUP BY ALL
    HAVING pairs >= 28 AND least(max(l.change) - min(l.change), max(f.change) - min(f.change)) > 1e-9
)
SELECT lead_metric_id, follow_metric_id, lag_days, count(*) AS site_count,
    sum(pairs)::BIGINT AS pair_count, avg(correlation) AS mean_correlation
FROM per_site
GROUP BY ALL
