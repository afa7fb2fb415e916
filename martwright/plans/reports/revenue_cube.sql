WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
facts AS (
    SELECT territory, channel, year(booked_at)::INT AS booked_year, account_id, amount
    FROM lines LEFT JOIN headers USING (order_id) LEFT JOIN branches USING (branch_id)
)
SELECT grouping(territory, channel, booked_year)::INT AS total_mask, territory, channel, booked_year,
    count(*) AS line_count, sum(amount) AS revenue, count(DISTINCT account_id) AS account_count
FROM facts
GROUP BY CUBE (territory, channel, booked_year)
HAVING count(*) > 0
