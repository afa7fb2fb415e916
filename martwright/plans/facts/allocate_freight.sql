WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
weighed AS (
    SELECT order_id, line_no, freight,
        if(max(greatest(quantity, 0)) OVER (PARTITION BY order_id) = 0, 1, greatest(quantity, 0)) AS weight
    FROM lines JOIN headers USING (order_id)
),
cumulated AS (
    SELECT *, (abs(freight) * 100)::HUGEINT AS cents, sum(weight) OVER (PARTITION BY order_id) AS whole,
        sum(weight) OVER (PARTITION BY order_id ORDER BY line_no) AS so_far
    FROM weighed
)
SELECT order_id, line_no,
    (sign(freight) * (cents * so_far // whole - cents * (so_far - weight) // whole)::BIGINT * 0.01)::DECIMAL(12, 2)
        AS allocated_freight
FROM cumulated
