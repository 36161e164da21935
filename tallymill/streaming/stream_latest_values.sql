WITH board AS (
    SELECT site_id, metric_id, reading_id, observed_at, metric_value
    FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY site_id, metric_id ORDER BY observed_at DESC, received_at DESC, reading_id DESC
    ) = 1
)
SELECT *, observed_at < max(observed_at) OVER () - INTERVAL 48 HOUR AS is_stale
FROM board
