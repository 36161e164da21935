WITH visits AS (
    SELECT DISTINCT user_id, occurred_at::DATE AS visit_day,
        min(occurred_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM usage_events
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT activity_day,
    count(DISTINCT user_id) FILTER (visit_day = activity_day) AS daily_users,
    count(DISTINCT user_id) FILTER (visit_day > activity_day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_day = activity_day) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT visit_day AS activity_day FROM visits)
JOIN visits ON visit_day BETWEEN activity_day - 27 AND activity_day
GROUP BY activity_day
