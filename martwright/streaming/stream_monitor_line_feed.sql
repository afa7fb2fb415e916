SELECT logged_at::DATE AS logged_date, count(*) AS rows_received,
    count(*) FILTER (logged_at > booked_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) - count(amount) AS rows_without_amount
FROM order_lines
GROUP BY logged_date
