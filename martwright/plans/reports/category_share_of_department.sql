WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
yearly AS (
    SELECT year(booked_at)::INT AS booked_year, department_id, category_id, sum(amount) AS revenue
    FROM lines LEFT JOIN product_catalog USING (product_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY booked_year, department_id), 0) AS share_of_department,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY booked_year), 0) AS share_of_year
FROM yearly
