WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
)
SELECT site_id, metric_id, date_trunc('week', observed_at)::DATE AS week_start,
    nullif(site_name, '') AS site_name,
    (sum(metric_value) FILTER (isodow(observed_at) = 1))::DECIMAL(28, 3) AS mon,
    (sum(metric_value) FILTER (isodow(observed_at) = 2))::DECIMAL(28, 3) AS tue,
    (sum(metric_value) FILTER (isodow(observed_at) = 3))::DECIMAL(28, 3) AS wed,
    (sum(metric_value) FILTER (isodow(observed_at) = 4))::DECIMAL(28, 3) AS thu,
    (sum(metric_value) FILTER (isodow(observed_at) = 5))::DECIMAL(28, 3) AS fri,
    (sum(metric_value) FILTER (isodow(observed_at) = 6))::DECIMAL(28, 3) AS sat,
    (sum(metric_value) FILTER (isodow(observed_at) = 7))::DECIMAL(28, 3) AS sun,
    sum(metric_value)::DECIMAL(28, 3) AS week_total
FROM points JOIN metric_defs USING (metric_id) LEFT JOIN sites USING (site_id)
WHERE metric_kind = 'flow'
GROUP BY ALL
