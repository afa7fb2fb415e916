WITH header_flags AS (
    SELECT count(*) OVER (PARTITION BY order_id) > 1 AS header_unique,
        account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_log) AS header_account,
        due_date < ordered_at::DATE AS header_due
    FROM order_headers
),
line_flags AS (
    SELECT count(*) OVER (PARTITION BY order_id, line_no) > 1 AS line_unique,
        amount IS NULL AS line_amount,
        order_id NOT IN (SELECT order_id FROM order_headers) AS line_header,
        product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) AS line_product,
        discount < 0 OR discount > 1 AS line_discount,
        voided_at < booked_at AS line_void
    FROM order_lines
),
counts (rule_name, checked_rows, violating_rows) AS (
    SELECT 'header_unique', count(*), count(*) FILTER (header_unique) FROM header_flags
    UNION ALL SELECT 'header_account', count(*), count(*) FILTER (header_account) FROM header_flags
    UNION ALL SELECT 'header_due', count(*), count(*) FILTER (header_due) FROM header_flags
    UNION ALL SELECT 'line_unique', count(*), count(*) FILTER (line_unique) FROM line_flags
    UNION ALL SELECT 'line_amount', count(*), count(*) FILTER (line_amount) FROM line_flags
    UNION ALL SELECT 'line_header', count(*), count(*) FILTER (line_header) FROM line_flags
    UNION ALL SELECT 'line_product', count(*), count(*) FILTER (line_product) FROM line_flags
    UNION ALL SELECT 'line_discount', count(*), count(*) FILTER (line_discount) FROM line_flags
    UNION ALL SELECT 'line_void', count(*), count(*) FILTER (line_void) FROM line_flags
)
SELECT *, violating_rows = 0 AS passed FROM counts
