SELECT site_id, metric_id, observed_at, reading_id, received_at, metric_value,
    metric_value IS NULL AS withdrawn
FROM readings
WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
) = 1
