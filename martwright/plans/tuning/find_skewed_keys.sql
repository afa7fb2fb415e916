WITH cells (key_column, key_value) AS (
    SELECT 'order_lines.product_id', product_id FROM order_lines
    UNION ALL SELECT 'order_lines.order_id', order_id FROM order_lines
    UNION ALL SELECT 'order_headers.account_id', account_id FROM order_headers
    UNION ALL SELECT 'order_headers.branch_id', branch_id FROM order_headers
)
SELECT key_column, key_value, (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS table_rows,
    count(*) AS estimated_rows
FROM cells
GROUP BY key_column, key_value
QUALIFY estimated_rows >= 0.015 * table_rows
