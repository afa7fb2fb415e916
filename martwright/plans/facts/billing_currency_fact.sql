WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
totals AS (SELECT order_id, sum(amount) AS amount FROM lines GROUP BY order_id),
quotes AS (SELECT * FROM fx_rates WHERE rate IS NOT NULL)
SELECT order_id, headers.currency, coalesce(amount, 0) AS home_amount, rate, rate_date,
    round(home_amount * rate, 2) AS billed_amount
FROM headers
LEFT JOIN totals USING (order_id)
ASOF LEFT JOIN quotes ON headers.currency = quotes.currency AND ordered_at::DATE >= rate_date
