WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
facts AS (SELECT * FROM lines LEFT JOIN product_catalog USING (product_id))
SELECT CASE WHEN grouping(product_id) = 0 THEN 'product' WHEN grouping(category_id) = 0 THEN 'category'
        WHEN grouping(department_id) = 0 THEN 'department' WHEN grouping(brand) = 0 THEN 'brand'
        ELSE 'total' END AS level_name,
    department_id, category_id, product_id, brand,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
FROM facts
GROUP BY GROUPING SETS (ROLLUP (department_id, category_id, product_id), (brand))
HAVING count(*) > 0
