WITH arrivals (source_table, happened_at, logged_at) AS (
    SELECT 'account_log', effective_at, logged_at FROM (SELECT DISTINCT * FROM account_log)
    UNION ALL SELECT 'order_headers', ordered_at, logged_at FROM (SELECT DISTINCT * FROM order_headers)
    UNION ALL SELECT 'order_lines', booked_at, logged_at FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL SELECT 'order_milestones', occurred_at, logged_at FROM (SELECT DISTINCT * FROM order_milestones)
    UNION ALL SELECT 'stock_moves', moved_at, logged_at FROM (SELECT DISTINCT * FROM stock_moves)
),
counts AS (
    SELECT source_table, count(*) AS row_count,
        list_filter([1, 24, 168, 720, 8760],
            lambda hours: (epoch_us(logged_at) - epoch_us(happened_at)) // 1000000 <= hours * 3600)[1] AS within_hours
    FROM arrivals
    WHERE happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT source_table, within_hours, row_count,
    sum(row_count) OVER (PARTITION BY source_table ORDER BY within_hours NULLS LAST)
        / sum(row_count) OVER (PARTITION BY source_table) AS share_arrived
FROM counts
