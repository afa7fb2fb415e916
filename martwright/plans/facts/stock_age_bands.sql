WITH moves AS (
    SELECT branch_id, product_id, DATE '2024-12-31' - moved_at::DATE AS age, greatest(quantity, 0) AS received,
        sum(quantity) OVER (PARTITION BY branch_id, product_id) AS on_hand,
        sum(received) OVER (PARTITION BY branch_id, product_id ORDER BY moved_at DESC, move_id) - received AS newer,
        greatest(least(received, on_hand - newer), 0) AS units
    FROM stock_moves
    WHERE moved_at < '2025-01-01'
)
SELECT branch_id, product_id, on_hand::BIGINT AS on_hand,
    sum(if(age <= 30, units, 0))::BIGINT AS units_0_30,
    sum(if(age BETWEEN 31 AND 90, units, 0))::BIGINT AS units_31_90,
    sum(if(age BETWEEN 91 AND 365, units, 0))::BIGINT AS units_91_365,
    sum(if(age > 365, units, 0))::BIGINT AS units_over_365
FROM moves
WHERE on_hand > 0
GROUP BY ALL
