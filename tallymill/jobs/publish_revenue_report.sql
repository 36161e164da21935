WITH lines AS (
    SELECT *, r_name AS region_name, year(o_orderdate)::INTEGER AS order_year
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT region_name, order_year,
    count(*) AS line_count,
    count(DISTINCT l_orderkey) AS order_count,
    sum(l_extendedprice * (1 - l_discount))
        FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)) AS revenue
FROM lines
GROUP BY ALL
