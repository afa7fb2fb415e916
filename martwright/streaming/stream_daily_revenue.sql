WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL)
SELECT booked_at::DATE AS booked_date, department_id, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
    sum(amount) AS revenue
FROM lines LEFT JOIN product_catalog USING (product_id)
GROUP BY ALL
