WITH days AS (
    SELECT DISTINCT branch_id, product_id, moved_at::DATE AS moved_on,
        sum(quantity) OVER (PARTITION BY branch_id, product_id ORDER BY moved_at::DATE) AS balance
    FROM stock_moves
),
empty_days AS (
    SELECT *, min(moved_on) FILTER (balance > 0) OVER (
        PARTITION BY branch_id, product_id ORDER BY moved_on ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS back_on
    FROM days
    QUALIFY balance <= 0
)
SELECT branch_id, product_id, min(moved_on) AS out_from, back_on, (back_on - out_from)::INT AS days_out
FROM empty_days
GROUP BY branch_id, product_id, back_on
