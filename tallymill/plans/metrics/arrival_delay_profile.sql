WITH delays AS (
    SELECT metric_id, greatest(max(received_at)::DATE - observed_at::DATE, 0)::INTEGER AS delay_days
    FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY site_id, metric_id, observed_at
)
SELECT DISTINCT metric_id, delay_days,
    count(*) OVER (PARTITION BY metric_id, delay_days) AS settled_count,
    cume_dist() OVER (PARTITION BY metric_id ORDER BY delay_days) AS final_share
FROM delays
