WITH checked AS (
    SELECT date_trunc('month', booked_at)::DATE AS month_start, amount,
        quantity IS NULL OR amount IS NULL
            OR order_id NOT IN (SELECT order_id FROM order_headers)
            OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)) AS is_bad
    FROM (SELECT DISTINCT * FROM order_lines)
)
SELECT month_start, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_count,
    bad_count * 20 <= line_count AS passed,
    if(passed, line_count - bad_count, 0) AS published_count,
    if(passed, sum(amount) FILTER (NOT is_bad), 0) AS published_amount
FROM checked
GROUP BY month_start
