WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT territory, brand, date_trunc('quarter', ordered_at)::DATE AS quarter_start, sum(amount) AS revenue,
    sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id) AS order_count,
    sum(amount)::DOUBLE / nullif(sum(quantity), 0) AS revenue_per_unit
FROM lines
JOIN headers USING (order_id)
JOIN product_catalog USING (product_id)
LEFT JOIN branches USING (branch_id)
WHERE channel IN ('web', 'edi') AND department_name IN ('Fixings', 'Tools', 'Electrical')
GROUP BY territory, brand, quarter_start
HAVING sum(amount) > 100
