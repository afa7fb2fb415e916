WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
states AS (SELECT account_id, effective_at, if(op = 'D', NULL, segment) AS segment FROM changes),
latest AS (SELECT account_id, last(segment ORDER BY effective_at) AS segment FROM states GROUP BY account_id)
SELECT year(ordered_at)::INT AS order_year, states.segment AS segment_then, latest.segment AS segment_now,
    sum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT headers.account_id) AS account_count
FROM lines
JOIN headers USING (order_id)
ASOF LEFT JOIN states ON states.account_id = headers.account_id AND ordered_at >= effective_at
LEFT JOIN latest ON latest.account_id = headers.account_id
GROUP BY ALL
