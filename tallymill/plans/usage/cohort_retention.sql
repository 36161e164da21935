WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', occurred_at)::DATE AS visit_week
    FROM usage_events
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
), members AS (
    SELECT user_id, min(visit_week) AS cohort_week FROM visits GROUP BY ALL
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT cohort_week, ((visit_week - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
    count(*) AS retained_users,
    count(*) / cohort_users AS retention
FROM visits JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
