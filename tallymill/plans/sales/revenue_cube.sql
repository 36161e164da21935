WITH lines AS (
    SELECT *, r_name AS region_name, c_mktsegment AS segment,
        year(o_orderdate)::INTEGER AS order_year
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT grouping(region_name, segment, order_year)::INTEGER AS grain,
    region_name, segment, order_year,
    count(*) AS line_count,
    count(DISTINCT c_custkey) AS customer_count,
    sum(l_extendedprice * (1 - l_discount))
        FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)) AS revenue
FROM lines
GROUP BY CUBE (region_name, segment, order_year)
HAVING count(*) > 0
