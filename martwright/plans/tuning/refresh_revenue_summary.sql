WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL)
SELECT product_id, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS line_count,
    count(amount) AS amount_count, sum(amount) AS amount_sum, min(amount) AS amount_min, max(amount) AS amount_max
FROM lines
GROUP BY ALL
