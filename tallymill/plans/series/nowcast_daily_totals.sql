WITH standing AS (
    SELECT metric_id, observed_at::DATE AS metric_day, age::INTEGER AS age, metric_value
    FROM readings JOIN metric_defs USING (metric_id), range(15) ages(age)
    WHERE metric_kind = 'flow' AND site_id IS NOT NULL
      AND received_at::DATE - observed_at::DATE <= age
    QUALIFY row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at, age ORDER BY received_at DESC, reading_id DESC
    ) = 1
), triangle AS (
    SELECT metric_id, metric_day, age, metric_day + age AS as_of_day,
           sum(if(metric_value > 0, metric_value, 0))::DECIMAL(28, 3) AS known
    FROM standing
    WHERE metric_day + age <= (SELECT max(received_at)::DATE FROM readings)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(known) OVER (PARTITION BY metric_id, metric_day ORDER BY age) AS known_before,
           max(known) FILTER (age = 14) OVER (PARTITION BY metric_id, metric_day) AS settled
    FROM triangle
), factors AS (
    SELECT e.metric_id, e.as_of_day, s.age,
           sum(s.known)::DOUBLE / nullif(sum(s.known_before), 0)::DOUBLE AS factor
    FROM (SELECT DISTINCT metric_id, as_of_day FROM triangle) e
    JOIN steps s ON s.metric_id = e.metric_id AND e.as_of_day - s.as_of_day BETWEEN 0 AND 27
    GROUP BY ALL
)
SELECT s.metric_id, s.metric_day, s.as_of_day, s.known AS known_value,
       s.known::DOUBLE * coalesce(product(f.factor), 1) AS estimated_value,
       s.settled AS settled_value
FROM steps s
LEFT JOIN factors f ON f.metric_id = s.metric_id AND f.as_of_day = s.as_of_day AND f.age > s.age
GROUP BY s.metric_id, s.metric_day, s.as_of_day, s.known, s.settled
