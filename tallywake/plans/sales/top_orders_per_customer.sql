SELECT o_custkey, (row_number() OVER by_value)::INTEGER AS price_rank, o_orderkey, o_totalprice
FROM orders
WHERE o_custkey IS NOT NULL AND NOT isnan(o_totalprice)
WINDOW by_value AS (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)
QUALIFY price_rank <= 3
