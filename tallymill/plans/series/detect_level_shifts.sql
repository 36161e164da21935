WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), daily AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day, sum(metric_value)::DOUBLE AS amount
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow' AND metric_value >= 0
    GROUP BY ALL
), pairs AS (
    SELECT a.*, b.amount AS earlier,
        CASE WHEN abs(a.amount - b.amount) >= 0.25 * greatest(a.amount, b.amount)
        THEN sign(a.amount - b.amount) END AS vote
    FROM daily a
    JOIN daily b ON b.site_id = a.site_id AND b.metric_id = a.metric_id
        AND b.metric_day = a.metric_day - 14
), rated AS (
    SELECT d.site_id, d.metric_id, d.metric_day AS shift_day,
        CASE WHEN count(earlier) >= 10 AND abs(sum(vote)) * 5 >= count(earlier) * 4
        THEN if(sum(vote) > 0, 'up', 'down') END AS direction,
        abs(sum(vote)) / count(earlier) AS agreement,
        avg(earlier) AS old_level,
        avg(p.amount) AS new_level
    FROM daily d
    LEFT JOIN pairs p ON p.site_id = d.site_id AND p.metric_id = d.metric_id
        AND p.metric_day - d.metric_day BETWEEN 0 AND 13
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, metric_id ORDER BY shift_day)
        - row_number() OVER (PARTITION BY site_id, metric_id, direction ORDER BY shift_day) AS run
    FROM rated
)
SELECT * EXCLUDE (run)
FROM stretches
WHERE direction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, metric_id, direction, run ORDER BY agreement DESC, shift_day
) = 1
