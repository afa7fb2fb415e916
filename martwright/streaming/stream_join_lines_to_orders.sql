WITH lines AS (SELECT DISTINCT * FROM order_lines),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT lines.order_id, line_no, product_id, amount, headers.order_id IS NOT NULL AS matched,
    account_id, branch_id, ordered_at
FROM lines
LEFT JOIN headers ON headers.order_id = lines.order_id
    AND headers.logged_at BETWEEN lines.logged_at - INTERVAL 24 HOUR AND lines.logged_at + INTERVAL 24 HOUR
