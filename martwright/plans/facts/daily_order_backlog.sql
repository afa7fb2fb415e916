WITH headers AS (SELECT DISTINCT * FROM order_headers),
closings AS (
    SELECT order_id, min(occurred_at)::DATE AS closed_on FROM order_milestones
    WHERE milestone IN ('shipped', 'delivered', 'cancelled')
    GROUP BY order_id
),
order_days AS (
    SELECT branch_id, due_date, ordered_at::DATE AS opened_on, coalesce(closed_on, 'infinity') AS closed_on,
        unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM headers LEFT JOIN closings USING (order_id)
)
SELECT branch_id, calendar_date,
    count(*) FILTER (opened_on <= calendar_date AND calendar_date < closed_on) AS open_orders,
    count(*) FILTER (opened_on <= calendar_date AND calendar_date < closed_on AND due_date < calendar_date)
        AS overdue_orders
FROM order_days
GROUP BY ALL
