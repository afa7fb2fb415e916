WITH lines AS (
    SELECT product_id, branch_id, date_trunc('month', booked_at)::DATE AS month_start, quantity, amount
    FROM (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL)
    LEFT JOIN (SELECT DISTINCT order_id, branch_id FROM order_headers) USING (order_id)
),
filings AS (
    SELECT *, lag(category_id) OVER in_time AS old_category_id, lead(extract_date) OVER in_time IS NULL AS is_final
    FROM (SELECT DISTINCT product_id, extract_date, category_id FROM catalog_extracts)
    WINDOW in_time AS (PARTITION BY product_id ORDER BY extract_date)
),
restatements AS (
    SELECT branch_id, month_start, unnest([old_category_id, category_id]) AS category_id, extract_date
    FROM lines JOIN filings USING (product_id)
    WHERE filings.category_id IS DISTINCT FROM old_category_id
        AND extract_date > (SELECT min(extract_date) FROM catalog_extracts)
),
totals AS (
    SELECT branch_id, category_id, month_start, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
        sum(amount) AS revenue
    FROM lines LEFT JOIN (FROM filings WHERE is_final) USING (product_id)
    GROUP BY ALL
)
SELECT totals.*, max(extract_date) AS restated_on
FROM totals
LEFT JOIN restatements ON restatements.branch_id IS NOT DISTINCT FROM totals.branch_id
    AND restatements.category_id IS NOT DISTINCT FROM totals.category_id
    AND restatements.month_start = totals.month_start
GROUP BY ALL
