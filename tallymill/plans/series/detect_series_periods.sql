WITH points AS (
    SELECT site_id, metric_id, epoch_us(observed_at) AS micros, metric_value
    FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC) = 1
), centred AS (
    SELECT site_id, metric_id, metric_value - avg(metric_value) OVER series AS d,
           (micros - min(micros) OVER series) / 86400e6 AS t,
           (max(micros) OVER series - min(micros) OVER series) / 86400e6 AS span
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind IN ('flow', 'gauge')
      AND metric_value >= coalesce(min_value, metric_value)
      AND metric_value <= coalesce(max_value, metric_value)
    WINDOW series AS (PARTITION BY site_id, metric_id)
    QUALIFY count(*) OVER series >= 28 AND count(DISTINCT metric_value) OVER series > 1
        AND span >= 14
), powers AS (
    SELECT site_id, metric_id, period, count(*) AS point_count,
           2 * (sum(d * cos(2 * pi() * t / period)) ^ 2 + sum(d * sin(2 * pi() * t / period)) ^ 2)
               / (count(*) * sum(d * d)) AS power
    FROM centred, (SELECT unnest([4] || range(8, 121)) / 4 AS period)
    WHERE 2 * period <= span
    GROUP BY ALL
)
SELECT site_id, metric_id, point_count,
       min(period) FILTER (power >= greatest_power - 1e-9) AS period_days,
       arg_min(power, period) FILTER (power >= greatest_power - 1e-9) AS period_power,
       max(power) FILTER (period = 7) AS weekly_power
FROM (SELECT *, max(power) OVER (PARTITION BY site_id, metric_id) AS greatest_power FROM powers)
GROUP BY ALL
