SELECT n_nationkey, n_name, r_name,
       year(o_orderdate)::INTEGER AS order_year,
       count(*) AS n_lines,
       count(DISTINCT o_orderkey) AS n_orders,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY n_nationkey, n_name, r_name, order_year
