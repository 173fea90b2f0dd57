SELECT grouping(o_orderstatus, o_orderpriority, order_year)::INTEGER AS rolled_up,
       o_orderstatus, o_orderpriority, order_year,
       count(*) AS n_orders,
       count(DISTINCT o_custkey) AS n_customers,
       sum(o_totalprice) AS total_price
FROM (SELECT *, year(o_orderdate)::INTEGER AS order_year FROM orders)
GROUP BY CUBE (o_orderstatus, o_orderpriority, order_year)
HAVING count(*) > 0
