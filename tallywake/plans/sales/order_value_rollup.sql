SELECT (3 - grouping(r_name) - grouping(n_name) - grouping(c_mktsegment))::INTEGER AS depth,
       r_name, n_name, c_mktsegment,
       count(*) AS n_orders,
       sum(o_totalprice) AS total_price
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
HAVING count(*) > 0
