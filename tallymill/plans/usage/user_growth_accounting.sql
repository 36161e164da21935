WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', occurred_at)::DATE AS week_start,
        week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
    FROM usage_events
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
), week_before AS (
    SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM visits
)
SELECT week_start,
    count(is_new) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(is_new) FILTER (was_active) AS retained_users,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
    count(*) FILTER (is_new IS NULL) AS lost_users
FROM visits FULL JOIN week_before USING (user_id, week_start)
GROUP BY ALL
HAVING count(is_new) > 0
