WITH months AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
),
on_offer AS (
    SELECT DISTINCT product_id, month_start
    FROM product_prices
    JOIN months ON valid_from <= last_day(month_start) AND coalesce(valid_to, 'infinity') > month_start
    WHERE price_kind = 'list' AND coalesce(valid_to, 'infinity') > valid_from
),
sold AS (
    SELECT DISTINCT product_id, date_trunc('month', booked_at)::DATE AS month_start, true AS was_sold
    FROM order_lines
    WHERE voided_at IS NULL AND quantity > 0
)
SELECT product_id, month_start, coalesce(was_sold, false) AS was_sold
FROM on_offer LEFT JOIN sold USING (product_id, month_start)
