WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT branch_id, year(booked_at)::INT AS booked_year,
    sum(amount) FILTER (channel = 'web') AS web,
    sum(amount) FILTER (channel = 'counter') AS counter,
    sum(amount) FILTER (channel = 'phone') AS phone,
    sum(amount) FILTER (channel = 'edi') AS edi,
    sum(amount) FILTER (channel = 'rep') AS rep,
    sum(amount) AS all_channels
FROM lines LEFT JOIN headers USING (order_id)
GROUP BY ALL
