WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), tested AS (
    SELECT rule_id, p.site_id, comparator, greatest(min_points, 1) AS needed,
        observed_at, metric_value,
        if(comparator = 'above', metric_value > threshold, metric_value < threshold) AS breaches
    FROM points p
    JOIN alert_rules r ON r.metric_id = p.metric_id AND (r.site_id IS NULL OR r.site_id = p.site_id)
    WHERE threshold IS NOT NULL AND comparator IN ('above', 'below')
), cleared AS (
    SELECT *, min(observed_at) FILTER (NOT breaches) OVER (
        PARTITION BY rule_id, site_id ORDER BY observed_at DESC
    ) AS resolved_at
    FROM tested
)
SELECT rule_id, site_id,
    min(observed_at) AS started_at,
    list(observed_at ORDER BY observed_at)[needed] AS fired_at,
    resolved_at,
    count(*) AS point_count,
    if(comparator = 'above', max(metric_value), min(metric_value)) AS worst_value
FROM cleared
WHERE breaches
GROUP BY rule_id, site_id, comparator, needed, resolved_at
HAVING count(*) >= needed
