WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), gaps AS (
    SELECT *, metric_day - 1
        - lag(metric_day) OVER (PARTITION BY site_id, metric_id ORDER BY metric_day) AS gap
    FROM (SELECT DISTINCT site_id, metric_id, observed_at::DATE AS metric_day FROM points)
)
SELECT site_id, metric_id, min(metric_day) AS first_day, max(metric_day) AS last_day,
    count(*) AS reported_days,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0)::INTEGER AS longest_gap_days,
    reported_days / (last_day - first_day + 1) AS coverage
FROM gaps
GROUP BY site_id, metric_id
