WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
tiered AS (
    SELECT *, CASE WHEN booked_at >= '2024-10-01' THEN 'day' WHEN booked_at >= '2023-07-01' THEN 'month'
        ELSE 'year' END AS tier
    FROM lines
)
SELECT tier, date_trunc(tier, booked_at)::DATE AS period_start, product_id, count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity, sum(amount) AS revenue
FROM tiered
GROUP BY ALL
