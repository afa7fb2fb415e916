WITH moves_by_month AS (
    SELECT *, date_trunc('month', moved_at)::DATE AS moved_in,
        unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM stock_moves
)
SELECT branch_id, product_id, month_start, count(*) FILTER (moved_in = month_start) AS move_count,
    sum(if(moved_in = month_start AND quantity > 0, quantity, 0))::BIGINT AS quantity_in,
    -sum(if(moved_in = month_start AND quantity < 0, quantity, 0))::BIGINT AS quantity_out,
    sum(if(moved_in <= month_start, quantity, 0))::BIGINT AS closing_balance
FROM moves_by_month
GROUP BY ALL
