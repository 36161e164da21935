WITH daily AS (
    SELECT c_mktsegment AS segment, o_orderdate::DATE AS order_day, sum(o_totalprice) AS day_value
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
)
SELECT segment, order_day, day_value,
    sum(day_value) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS sum_7d,
    sum(day_value) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING) / 28 AS mean_28d,
    sum(day_value) OVER (
        PARTITION BY segment, date_trunc('month', order_day) ORDER BY order_day
    ) AS month_to_date,
    sum(day_value) OVER (PARTITION BY segment, year(order_day) ORDER BY order_day) AS year_to_date
FROM daily
WINDOW by_day AS (PARTITION BY segment ORDER BY order_day)
