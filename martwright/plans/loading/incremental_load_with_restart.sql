SELECT move_id,
    CASE WHEN logged_at <= '2023-01-01' THEN 1 WHEN logged_at <= '2024-01-01' THEN 2
        WHEN logged_at <= '2024-07-01' THEN 3 ELSE 4 END AS batch_id,
    branch_id, product_id, reason, quantity, moved_at, logged_at
FROM stock_moves
