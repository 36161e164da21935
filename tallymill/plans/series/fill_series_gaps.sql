WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), daily AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, avg(metric_value) AS day_mean
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'gauge'
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(metric_day) OVER by_day - metric_day AS span,
        lead(day_mean) OVER by_day AS next_mean
    FROM daily
    WINDOW by_day AS (PARTITION BY site_id, metric_id ORDER BY metric_day)
)
SELECT site_id, metric_id, metric_day, false AS is_filled,
    day_mean AS carried_value, day_mean AS linear_value
FROM daily
UNION ALL
SELECT site_id, metric_id, metric_day + days_on::INTEGER, true,
    day_mean, day_mean + (next_mean - day_mean) * days_on / span
FROM (SELECT *, unnest(range(1, span)) AS days_on FROM gaps WHERE span <= 7)
