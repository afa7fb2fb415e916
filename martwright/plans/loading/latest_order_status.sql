SELECT order_id, event_id, milestone, occurred_at, carrier
FROM order_milestones
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at DESC NULLS LAST, event_id DESC) = 1
