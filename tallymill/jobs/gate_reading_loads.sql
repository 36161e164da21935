WITH arrivals AS (
    SELECT DISTINCT reading_id, metric_id, received_at::DATE AS received_day, metric_value,
           site_id IS NULL OR metric_id IS NULL OR observed_at IS NULL AS incomplete
    FROM readings
), loads AS (
    SELECT metric_id, received_day, count(*) AS row_count, count_if(incomplete) AS incomplete
    FROM arrivals GROUP BY ALL
), compared AS (
    SELECT l.*, a.received_day = l.received_day AS own, a.received_day AS from_day, metric_value
    FROM loads l JOIN arrivals a
      ON a.metric_id IS NOT DISTINCT FROM l.metric_id
     AND l.received_day - a.received_day IN (0, 7, 14, 21, 28)
), shares AS (
    SELECT *,
           count(metric_value) FILTER (own) OVER up_to AS own_below,
           count(metric_value) FILTER (NOT own) OVER up_to AS baseline_below,
           count(metric_value) FILTER (own) OVER whole AS own_values,
           count(metric_value) FILTER (NOT own) OVER whole AS baseline_values
    FROM compared
    WINDOW whole AS (PARTITION BY metric_id, received_day),
           up_to AS (PARTITION BY metric_id, received_day ORDER BY metric_value)
), checks AS (
    SELECT metric_id, received_day, row_count, incomplete,
           count(*) FILTER (NOT own) / nullif(count(DISTINCT from_day) - 1, 0) AS expected_rows,
           max(abs(own_below * baseline_values - baseline_below * own_values)
               / (own_values * baseline_values))
               FILTER (least(own_values, baseline_values) >= 20) AS drift
    FROM shares GROUP BY ALL
)
SELECT metric_id, received_day, row_count, expected_rows, drift,
       CASE WHEN 20 * incomplete > row_count THEN 'incomplete'
            WHEN row_count NOT BETWEEN expected_rows / 2 AND expected_rows * 2 THEN 'volume'
            WHEN drift > 0.25 THEN 'drift'
            ELSE 'passed' END AS verdict,
       if(verdict = 'passed', row_count, 0) AS published_rows
FROM checks
