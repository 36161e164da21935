WITH monthly AS (
    SELECT c_nationkey AS nation_key, date_trunc('month', o_orderdate)::DATE AS order_month,
        sum(o_totalprice) AS order_value
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
)
SELECT this.nation_key, this.order_month, this.order_value,
    m.order_value AS prev_month_value,
    y.order_value AS prev_year_value,
    (this.order_value - m.order_value) / nullif(abs(m.order_value), 0) AS month_growth,
    (this.order_value - y.order_value) / nullif(abs(y.order_value), 0) AS year_growth
FROM monthly this
LEFT JOIN monthly m ON m.nation_key IS NOT DISTINCT FROM this.nation_key
    AND m.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.nation_key IS NOT DISTINCT FROM this.nation_key
    AND y.order_month = this.order_month - INTERVAL 12 MONTH
