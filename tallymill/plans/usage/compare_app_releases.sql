WITH once AS (
    SELECT DISTINCT event_id, user_id, device.platform, device.app_version, event_name, latency_ms
    FROM usage_events
    WHERE user_id IS NOT NULL AND device.platform IS NOT NULL
        AND device.app_version SIMILAR TO '[0-9]{1,9}[.][0-9]{1,9}'
), measured AS (
    SELECT *, 'error_rate' AS measure, if(lower(trim(event_name, ' ')) = 'error', 1, 0) AS value
    FROM once
    UNION ALL
    SELECT *, 'latency', latency_ms FROM once WHERE latency_ms >= 0
), releases AS (
    SELECT platform, measure, app_version, count(DISTINCT user_id) AS user_count,
        avg(value) AS mean_value, count(*) AS events,
        lag(app_version) OVER in_order AS previous_version,
        lag(count(DISTINCT user_id)) OVER in_order AS previous_users,
        lag(avg(value)) OVER in_order AS previous_mean
    FROM measured
    GROUP BY platform, measure, app_version
    WINDOW in_order AS (
        PARTITION BY platform, measure ORDER BY string_split(app_version, '.')::INT[], app_version
    )
), differences AS (
    SELECT r.platform, r.measure, r.app_version, m.user_id,
        sum(if(m.app_version = r.app_version, 1, -1) * (m.value - m.mean_value) / m.events) AS gap
    FROM releases r
    JOIN (FROM measured JOIN releases USING (platform, measure, app_version)) m
        ON m.platform = r.platform AND m.measure = r.measure
        AND m.app_version IN (r.app_version, r.previous_version)
    GROUP BY ALL
), errors AS (
    SELECT platform, measure, app_version, sqrt(sum(gap * gap)) AS error FROM differences GROUP BY ALL
)
SELECT platform, measure, app_version, user_count, mean_value, previous_version,
    if(user_count >= 30 AND previous_users >= 30, error, NULL) AS std_error,
    abs(mean_value - previous_mean) > 1.96 * std_error AS is_significant
FROM releases JOIN errors USING (platform, measure, app_version)
