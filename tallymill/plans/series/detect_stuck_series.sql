WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), moves AS (
    SELECT *, metric_value <> lag(metric_value) OVER series AS moved,
        lead(observed_at) OVER series AS next_at
    FROM points
    WINDOW series AS (PARTITION BY site_id, metric_id ORDER BY observed_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (moved) OVER (PARTITION BY site_id, metric_id ORDER BY observed_at) AS run
    FROM moves
)
SELECT site_id, metric_id, min(observed_at) AS started_at,
    last(next_at ORDER BY observed_at) AS resolved_at,
    count(*) AS point_count,
    metric_value AS stuck_value
FROM numbered
GROUP BY site_id, metric_id, run, metric_value
HAVING count(*) >= 5
