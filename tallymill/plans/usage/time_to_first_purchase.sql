WITH used AS (
    SELECT *, occurred_at::DATE AS day FROM usage_events
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
), users AS (
    SELECT first(device.platform ORDER BY occurred_at, event_id) AS platform,
           min(day) FILTER (lower(trim(event_name, ' ')) = 'purchase') AS bought_on,
           (coalesce(bought_on, (SELECT max(day) FROM used)) - min(day))::INT AS day_no
    FROM used GROUP BY user_id
), risk_sets AS (
    SELECT p.platform, t.day_no, count(*)::DOUBLE AS n,
           count(bought_on) FILTER (u.day_no = t.day_no) AS d,
           count(*) FILTER (u.platform IS NOT DISTINCT FROM p.platform) AS at_risk,
           count(*) FILTER (u.platform IS NOT DISTINCT FROM p.platform AND u.day_no = t.day_no)
               AS leaving,
           count(bought_on)
               FILTER (u.platform IS NOT DISTINCT FROM p.platform AND u.day_no = t.day_no) AS buyers
    FROM (SELECT DISTINCT platform FROM users) p, (SELECT DISTINCT day_no FROM users) t, users u
    WHERE u.day_no >= t.day_no
    GROUP BY ALL
)
SELECT platform, day_no, at_risk, buyers, leaving - buyers AS censored_users,
       product(1 - buyers / nullif(at_risk, 0)) OVER (own ORDER BY day_no) AS survival,
       sum(buyers - d * at_risk / n) OVER own / nullif(sqrt(
           sum(d * at_risk / n * (1 - at_risk / n) * (n - d) / nullif(n - 1, 0)) OVER own), 0)
           AS log_rank_z
FROM risk_sets
WINDOW own AS (PARTITION BY platform)
QUALIFY leaving > 0
