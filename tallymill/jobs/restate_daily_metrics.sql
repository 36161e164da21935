WITH winners AS (
    SELECT site_id, metric_id, observed_at,
        last(metric_value ORDER BY received_at, reading_id)
            FILTER (received_at < TIMESTAMP '2024-02-01') AS old_value,
        last(metric_value ORDER BY received_at, reading_id) AS new_value
    FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at < TIMESTAMP '2024-02-01'
    GROUP BY ALL
), figures AS (
    SELECT site_id, metric_id, observed_at::DATE AS metric_day,
        count(old_value) AS old_count, count(new_value) AS new_count,
        sum(old_value)::DECIMAL(28, 3) AS old_sum, sum(new_value)::DECIMAL(28, 3) AS new_sum
    FROM winners
    GROUP BY ALL
)
SELECT *,
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM figures
WHERE old_count <> new_count OR old_sum <> new_sum
