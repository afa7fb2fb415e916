WITH pairs AS (
    SELECT l_orderkey AS order_id, l_suppkey AS supplier_id,
        sum(if(isfinite(l_quantity) AND l_quantity > 0, l_quantity, 0)) AS quantity
    FROM lineitem
    GROUP BY ALL
)
SELECT order_id, supplier_id,
    if(sum(quantity) OVER whole = 0, 1 / count(*) OVER whole, quantity / sum(quantity) OVER whole) AS weight
FROM pairs
WINDOW whole AS (PARTITION BY order_id)
