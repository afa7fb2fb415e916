WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT order_id, account_id, ordered_at, count(line_no) AS line_count, sum(amount) AS revenue
FROM headers LEFT JOIN lines USING (order_id)
GROUP BY ALL
