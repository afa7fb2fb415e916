WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
facts AS (
    SELECT branch_id, ordered_at AS happened_at, 1 AS one_order, freight FROM headers
    UNION ALL BY NAME
    SELECT branch_id, booked_at AS happened_at, amount FROM lines LEFT JOIN headers USING (order_id)
    UNION ALL BY NAME
    SELECT branch_id, moved_at AS happened_at, quantity FROM stock_moves
)
SELECT territory, date_trunc('month', happened_at)::DATE AS month_start, sum(one_order)::BIGINT AS order_count,
    sum(freight) AS freight, sum(amount) AS revenue, sum(quantity)::BIGINT AS stock_change
FROM facts LEFT JOIN branches USING (branch_id)
GROUP BY ALL
