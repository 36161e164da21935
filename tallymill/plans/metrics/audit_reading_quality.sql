SELECT metric_id, received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) - count(DISTINCT reading_id) AS copy_count,
    count(DISTINCT reading_id)
        FILTER (r.site_id IS NULL OR metric_id IS NULL OR observed_at IS NULL) AS no_key_count,
    count(DISTINCT reading_id) FILTER (metric_value IS NULL) AS no_value_count,
    count(DISTINCT reading_id)
        FILTER (r.site_id IS NOT NULL AND s.site_id IS NULL) AS unknown_site_count,
    count(DISTINCT reading_id)
        FILTER (metric_value < min_value OR metric_value > max_value) AS out_of_range_count,
    count(DISTINCT reading_id) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS late_count,
    count(DISTINCT reading_id) FILTER (received_at < observed_at) AS early_count
FROM readings r
LEFT JOIN metric_defs USING (metric_id)
LEFT JOIN sites s ON s.site_id = r.site_id
GROUP BY ALL
