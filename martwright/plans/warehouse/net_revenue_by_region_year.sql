SELECT r_name AS region, year(o_orderdate)::INT AS order_year, count(*) AS line_count,
    sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))
        * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(4, 2))))::DECIMAL(38, 4) AS net_revenue
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
