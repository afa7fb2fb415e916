SELECT c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS segment, c_nationkey AS nation_id,
    n_name AS nation_name, n_regionkey AS region_id, r_name AS region_name
FROM customer
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
