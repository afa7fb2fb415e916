WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
per_account AS (
    SELECT territory, year(booked_at)::INT AS booked_year, account_id, sum(amount) AS revenue
    FROM lines JOIN headers USING (order_id) LEFT JOIN branches USING (branch_id)
    WHERE amount IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY territory, booked_year ORDER BY revenue DESC))::INT AS revenue_rank,
    (row_number() OVER (PARTITION BY territory, booked_year ORDER BY revenue DESC, account_id))::INT AS place
FROM per_account
QUALIFY revenue_rank <= 3
