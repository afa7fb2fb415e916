SELECT date_trunc('month', booked_at)::DATE AS month_start,
    if(max(logged_at) >= '2024-10-01', 2, 1) AS load_id, count(*) AS line_count, sum(amount) AS amount
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY month_start
