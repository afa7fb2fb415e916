WITH distinct_lines AS (
    SELECT DISTINCT *, order_id IN (SELECT order_id FROM order_headers) AS has_header FROM order_lines
),
layers AS (
    SELECT 'staging' AS layer, booked_at, quantity, amount FROM order_lines
    UNION ALL
    SELECT if(has_header, 'core', 'quarantine'), booked_at, quantity, amount FROM distinct_lines
    UNION ALL
    SELECT unnest(['mart', 'summary']), booked_at, quantity, amount FROM distinct_lines
    WHERE has_header AND voided_at IS NULL
)
SELECT layer, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity, sum(amount) AS amount
FROM layers
GROUP BY ALL
