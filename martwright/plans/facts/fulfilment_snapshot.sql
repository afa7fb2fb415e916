WITH headers AS (SELECT DISTINCT * FROM order_headers),
reached AS (
    SELECT order_id,
        min(occurred_at) FILTER (milestone = 'picked') AS picked_at,
        min(occurred_at) FILTER (milestone = 'shipped') AS shipped_at,
        min(occurred_at) FILTER (milestone = 'delivered') AS delivered_at,
        min(occurred_at) FILTER (milestone = 'returned') AS returned_at,
        min(occurred_at) FILTER (milestone = 'cancelled') AS cancelled_at
    FROM order_milestones
    GROUP BY order_id
)
SELECT order_id, ordered_at, picked_at, shipped_at, delivered_at, returned_at, cancelled_at,
    (epoch_us(shipped_at) - epoch_us(ordered_at)) // 1000000 AS seconds_to_ship,
    (epoch_us(delivered_at) - epoch_us(shipped_at)) // 1000000 AS seconds_in_transit
FROM headers FULL JOIN reached USING (order_id)
