WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
facts AS (
    SELECT account_id AS account, branch_id AS branch, date_trunc('month', booked_at) AS month, product_id AS product
    FROM lines LEFT JOIN headers USING (order_id)
),
combinations AS (
    SELECT grouping(account, branch, month, product) AS left_out
    FROM facts
    GROUP BY CUBE (account, branch, month, product)
),
sizes AS (
    SELECT mask, count(left_out) AS row_count,
        array_to_string(list_filter(['account', 'branch', 'month', 'product'],
            lambda name, position: mask & (16 >> position) = 0), ',') AS grain
    FROM range(15) AS masks(mask) LEFT JOIN combinations ON left_out = mask
    GROUP BY mask
)
SELECT grain, row_count, (SELECT count(*) FROM facts) / nullif(row_count, 0) AS reduction FROM sizes
