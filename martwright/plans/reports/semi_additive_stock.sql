-- A move counts towards the balance of every day of a month from its own day on.
WITH moves_by_month AS (
    SELECT *, moved_at::DATE AS moved_on,
        unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM stock_moves
),
per_product AS (
    SELECT branch_id, product_id, month_start,
        sum(if(moved_on <= month_start, quantity, 0)) AS on_first_day,
        sum(if(moved_on <= last_day(month_start), quantity, 0)) AS on_last_day,
        sum(quantity * greatest(last_day(month_start) - greatest(moved_on, month_start) + 1, 0)) AS unit_days
    FROM moves_by_month
    GROUP BY ALL
)
SELECT branch_id, month_start, sum(on_first_day)::BIGINT AS first_day_balance,
    sum(on_last_day)::BIGINT AS last_day_balance, sum(unit_days) / day(last_day(month_start)) AS average_balance,
    count(*) FILTER (on_last_day > 0) AS products_in_stock
FROM per_product
GROUP BY branch_id, month_start
