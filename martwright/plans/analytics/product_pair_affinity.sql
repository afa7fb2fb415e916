WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE voided_at IS NULL AND quantity > 0 AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS pair_orders,
    one.baskets AS product_orders, other.baskets AS other_product_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (one.baskets * other.baskets) AS lift
FROM counted AS one JOIN counted AS other ON one.order_id = other.order_id AND one.product_id < other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets
HAVING count(*) >= 3
