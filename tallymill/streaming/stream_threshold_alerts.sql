WITH RECURSIVE breaches AS (
    SELECT rule_id, reading_id, m.site_id, received_at, metric_value, severity
    FROM readings m
    JOIN alert_rules r ON r.metric_id = m.metric_id AND (r.site_id IS NULL OR r.site_id = m.site_id)
    WHERE m.site_id IS NOT NULL AND CASE comparator
        WHEN 'above' THEN metric_value > threshold
        WHEN 'below' THEN metric_value < threshold
    END
    QUALIFY row_number() OVER (PARTITION BY rule_id, m.site_id, received_at ORDER BY reading_id) = 1
), notified (rule_id, site_id, received_at) AS (
    SELECT rule_id, site_id, min(received_at) FROM breaches GROUP BY ALL
    UNION ALL
    SELECT n.rule_id, n.site_id, min(b.received_at)
    FROM notified n
    JOIN breaches b ON b.rule_id = n.rule_id AND b.site_id = n.site_id
        AND b.received_at >= n.received_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT * FROM breaches SEMI JOIN notified USING (rule_id, site_id, received_at)
