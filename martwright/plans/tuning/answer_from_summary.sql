WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT territory, year(booked_at)::INT AS booked_year, count(*) AS line_count, sum(amount) AS revenue,
    min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount
FROM lines LEFT JOIN headers USING (order_id) LEFT JOIN branches USING (branch_id)
GROUP BY ALL
