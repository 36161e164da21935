WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), holds AS (
    SELECT site_id, metric_id, metric_value, observed_at,
        least(
            lead(observed_at) OVER (PARTITION BY site_id, metric_id ORDER BY observed_at),
            observed_at + INTERVAL 24 HOUR
        ) AS held_until
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'gauge'
), shares AS (
    SELECT *, epoch_us(least(held_until, (metric_day + 1)::TIMESTAMP))
        - epoch_us(greatest(observed_at, metric_day::TIMESTAMP)) AS held
    FROM (SELECT *, observed_at::DATE + unnest([0, 1]) AS metric_day FROM holds)
)
SELECT site_id, metric_id, metric_day,
    sum(held) / 1e6 AS covered_seconds,
    sum(metric_value::DOUBLE * held) / sum(held) AS weighted_mean
FROM shares
WHERE held > 0
GROUP BY ALL
