WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
costed AS (
    SELECT lines.*, quantity * price::DECIMAL(38, 2) AS cost
    FROM lines
    LEFT JOIN product_prices AS prices ON price_kind = 'cost' AND prices.product_id = lines.product_id
        AND prices.valid_from <= booked_at::DATE AND booked_at::DATE < coalesce(prices.valid_to, 'infinity')
    WHERE quantity IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY valid_from DESC, price_id DESC) = 1
)
SELECT category_id, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS line_count,
    sum(amount) AS revenue, count(*) - count(cost) AS uncosted_count, sum(cost) AS total_cost,
    sum(amount) FILTER (cost IS NOT NULL) - total_cost AS margin
FROM costed LEFT JOIN product_catalog USING (product_id)
GROUP BY category_id, month_start
