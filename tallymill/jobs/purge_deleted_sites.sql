WITH deleted AS (
    SELECT site_id, changed_at AS deleted_at FROM site_changes
    WHERE site_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY op = 'delete' AND row_number() OVER (
        PARTITION BY site_id ORDER BY changed_at DESC, received_at DESC, change_id DESC
    ) = 1
), all_rows AS (
    SELECT 'readings' AS table_name, site_id FROM readings
    UNION ALL SELECT 'usage_events', site_id FROM usage_events
    UNION ALL SELECT 'metric_targets', site_id FROM metric_targets
)
SELECT table_name, site_id, deleted_at, count(*) AS rows_before,
    count(*) FILTER (deleted_at IS NULL) AS rows_after
FROM all_rows LEFT JOIN deleted USING (site_id)
GROUP BY table_name, site_id, deleted_at
