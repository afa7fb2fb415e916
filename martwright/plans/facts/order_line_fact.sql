WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
product_keys AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM product_catalog),
branch_keys AS (SELECT branch_id, row_number() OVER (ORDER BY branch_id) AS branch_key FROM branches)
SELECT order_id, line_no, coalesce(product_key, -1) AS product_key, coalesce(branch_key, -1) AS branch_key,
    strftime(booked_at, '%Y%m%d')::INT AS booked_date_key,
    coalesce(strftime(ordered_at, '%Y%m%d')::INT, -1) AS order_date_key,
    coalesce(strftime(due_date, '%Y%m%d')::INT, -1) AS due_date_key,
    quantity, amount AS net_amount, quantity * unit_price::DECIMAL(38, 2) AS gross_amount,
    gross_amount - net_amount AS discount_amount
FROM lines
LEFT JOIN headers USING (order_id)
LEFT JOIN product_keys USING (product_id)
LEFT JOIN branch_keys USING (branch_id)
