WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), daily AS (
    -- Two more places make room for halving twice without loss.
    SELECT site_id, metric_id, observed_at::DATE AS metric_day,
        sum(metric_value)::DECIMAL(30, 5) AS day_value
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow'
    GROUP BY ALL
), history AS (
    SELECT d.*, h.day_value AS past_value,
        median(h.day_value) OVER (PARTITION BY d.site_id, d.metric_id, d.metric_day) AS expected
    FROM daily d
    JOIN daily h ON h.site_id = d.site_id AND h.metric_id = d.metric_id
        AND dayofweek(h.metric_day) = dayofweek(d.metric_day)
        AND d.metric_day - h.metric_day BETWEEN 7 AND 56
), compared AS (
    SELECT site_id, metric_id, metric_day, day_value, expected,
        count(*)::INTEGER AS history_days, median(abs(past_value - expected)) AS typical
    FROM history
    GROUP BY ALL
)
SELECT site_id, metric_id, metric_day, day_value::DECIMAL(28, 3) AS day_value, history_days,
    expected::DOUBLE AS expected_value, typical::DOUBLE AS typical_deviation
FROM compared
WHERE history_days >= 4
    AND abs(day_value - expected) > 6 * typical
    AND 2 * abs(day_value - expected) > abs(expected)
