WITH all_rows AS (
    SELECT DISTINCT 'order_headers' AS table_name, * FROM order_headers
    UNION ALL BY NAME
    SELECT DISTINCT 'order_lines' AS table_name, * FROM order_lines
    UNION ALL BY NAME
    SELECT DISTINCT 'order_milestones' AS table_name, * FROM order_milestones
),
orders AS (SELECT DISTINCT order_id, date_trunc('month', ordered_at)::DATE AS month_start FROM order_headers),
moves AS (
    SELECT order_id, min(run) AS run
    FROM orders, (VALUES (1, TIMESTAMP '2023-01-01'), (2, TIMESTAMP '2024-01-01')) AS runs(run, cutoff)
    WHERE order_id IN (SELECT order_id FROM order_milestones WHERE milestone IN ('delivered', 'cancelled'))
        AND NOT EXISTS (
            FROM all_rows WHERE all_rows.order_id = orders.order_id AND (logged_at >= cutoff OR voided_at >= cutoff)
        )
    GROUP BY order_id
)
SELECT table_name, coalesce(run, 0) AS archive_run, month_start, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count, sum(amount) AS amount
FROM all_rows
LEFT JOIN orders USING (order_id)
LEFT JOIN moves USING (order_id)
GROUP BY ALL
