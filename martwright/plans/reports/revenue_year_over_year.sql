WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
monthly AS (
    SELECT account_id, date_trunc('month', booked_at)::DATE AS month_start, sum(amount) AS revenue
    FROM lines LEFT JOIN headers USING (order_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT monthly.*, earlier.revenue AS prior_revenue, monthly.revenue - earlier.revenue AS difference,
    difference::DOUBLE / nullif(prior_revenue, 0)::DOUBLE AS growth
FROM monthly
LEFT JOIN monthly AS earlier ON earlier.account_id IS NOT DISTINCT FROM monthly.account_id
    AND earlier.month_start = monthly.month_start - INTERVAL 12 MONTH
