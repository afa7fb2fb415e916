WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
earners AS (
    SELECT product_id, sum(amount) AS revenue FROM lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS place, sum(revenue) OVER by_revenue AS so_far,
        sum(revenue) OVER () AS total
    FROM earners
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A' WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
