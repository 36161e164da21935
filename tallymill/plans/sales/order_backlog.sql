WITH lines AS (
    SELECT o_orderkey, o_orderpriority AS priority, o_orderdate::DATE AS opens, l_shipdate::DATE AS ships
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE opens IS NOT NULL AND (ships >= opens) IS NOT FALSE
), spans AS (
    SELECT priority, min(opens) AS first_day, max(greatest(opens, ships)) AS last_day
    FROM lines GROUP BY ALL
), line_days AS (
    SELECT l.*, unnest(generate_series(opens, coalesce(ships, last_day), INTERVAL 1 DAY))::DATE AS day
    FROM lines l JOIN spans s ON l.priority IS NOT DISTINCT FROM s.priority
), calendar AS (
    SELECT priority, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS backlog_day
    FROM spans
)
SELECT c.priority, backlog_day,
    count(*) FILTER (opens = day) AS opened_lines,
    count(*) FILTER (ships = day) AS shipped_lines,
    count(age) AS open_lines,
    count(DISTINCT o_orderkey) FILTER (age IS NOT NULL) AS open_orders,
    count(*) FILTER (age > 30) AS overdue_lines,
    avg(age) AS mean_age_days
FROM calendar c
LEFT JOIN (SELECT *, if(ships = day, NULL, day - opens) AS age FROM line_days) l
    ON l.priority IS NOT DISTINCT FROM c.priority AND day = backlog_day
GROUP BY ALL
