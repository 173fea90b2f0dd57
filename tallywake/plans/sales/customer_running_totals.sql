SELECT o_orderkey, o_custkey, o_orderdate,
       count(*) OVER history AS order_number,
       sum(o_totalprice) OVER history AS running_total
FROM orders
WHERE o_custkey IS NOT NULL
WINDOW history AS (
    PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey ROWS UNBOUNDED PRECEDING
)
