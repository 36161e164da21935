-- Lists every slice, and compares each one that qualifies with all that are wider.
WITH used AS (
    SELECT DISTINCT event_id, site_id, device.platform, device.app_version, page_path,
           occurred_at::DATE AS event_day,
           coalesce(lower(trim(event_name, ' ')) = 'error' OR latency_ms > 1000, false) AS bad
    FROM usage_events WHERE occurred_at IS NOT NULL
), slices AS (
    SELECT site_id, platform, app_version, page_path, event_day,
           count(*) AS event_count, count(*) FILTER (bad) AS bad_count,
           grouping(site_id, platform, app_version, page_path, event_day) AS left_open
    FROM used
    GROUP BY CUBE (site_id, platform, app_version, page_path, event_day)
    HAVING left_open = 16 * (site_id IS NULL)::INT + 8 * (platform IS NULL)::INT
        + 4 * (app_version IS NULL)::INT + 2 * (page_path IS NULL)::INT + (event_day IS NULL)::INT
), supported AS MATERIALIZED (
    SELECT * FROM slices WHERE bad_count >= 5
)
SELECT s.* EXCLUDE (left_open), s.bad_count / s.event_count AS bad_rate,
       s.bad_count / s.event_count / (overall.bad_count / overall.event_count) AS lift
FROM supported s JOIN supported overall ON overall.left_open = 31
WHERE 1000 * s.bad_count >= overall.bad_count
  AND 2 * s.bad_count * overall.event_count >= 3 * s.event_count * overall.bad_count
  AND NOT EXISTS (
      SELECT 1 FROM supported w
      WHERE w.left_open != s.left_open
        AND (w.site_id IS NULL OR w.site_id = s.site_id)
        AND (w.platform IS NULL OR w.platform = s.platform)
        AND (w.app_version IS NULL OR w.app_version = s.app_version)
        AND (w.page_path IS NULL OR w.page_path = s.page_path)
        AND (w.event_day IS NULL OR w.event_day = s.event_day)
        AND w.bad_count * s.event_count >= s.bad_count * w.event_count)
