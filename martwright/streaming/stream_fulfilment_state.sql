SELECT order_id, count(DISTINCT event_id) AS event_count,
    min(occurred_at) FILTER (milestone = 'picked') AS picked_at,
    min(occurred_at) FILTER (milestone = 'shipped') AS shipped_at,
    min(occurred_at) FILTER (milestone = 'delivered') AS delivered_at,
    last(milestone ORDER BY occurred_at NULLS FIRST, event_id) AS status
FROM order_milestones
GROUP BY order_id
