WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
monthly AS (
    SELECT product_id, date_trunc('month', booked_at)::DATE AS month_start, sum(amount) AS revenue
    FROM lines
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY product_id, year(month_start) ORDER BY month_start) AS year_to_date,
    sum(revenue) OVER (PARTITION BY product_id ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING) AS moving_3_months
FROM monthly
