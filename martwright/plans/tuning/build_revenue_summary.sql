WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT branch_id, category_id, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS line_count,
    count(amount) AS amount_count, sum(amount) AS amount_sum, min(amount) AS amount_min, max(amount) AS amount_max,
    count(quantity) AS quantity_count, sum(quantity)::BIGINT AS quantity_sum, min(quantity) AS quantity_min,
    max(quantity) AS quantity_max
FROM lines LEFT JOIN headers USING (order_id) LEFT JOIN product_catalog USING (product_id)
GROUP BY ALL
