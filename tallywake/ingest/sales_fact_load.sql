WITH judged AS (
    SELECT *,
           CASE WHEN o_orderkey IS NULL THEN 'no_order'
                WHEN o_orderdate IS NULL THEN 'no_date'
                WHEN c_custkey IS NULL THEN 'no_customer'
                WHEN p_partkey IS NULL THEN 'no_part'
                WHEN s_suppkey IS NULL THEN 'no_supplier'
                WHEN isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
                    THEN 'loaded'
                ELSE 'bad_amount' END AS status
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, status,
       date_trunc('month', o_orderdate)::DATE AS order_month,
       if(status = 'loaded', o_custkey, NULL) AS o_custkey,
       if(status = 'loaded', c_mktsegment, NULL) AS c_mktsegment,
       if(status = 'loaded', p_brand, NULL) AS p_brand,
       if(status = 'loaded', s_name, NULL) AS s_name,
       if(status = 'loaded', l_extendedprice * (1 - l_discount), NULL) AS net_revenue
FROM judged
