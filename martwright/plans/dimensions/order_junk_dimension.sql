WITH banded AS (
    SELECT DISTINCT order_id, channel, pay_method, is_rush,
        CASE WHEN freight >= 20 THEN 'high' WHEN freight > 0 THEN 'low' WHEN freight = 0 THEN 'free'
            WHEN freight < 0 THEN 'credit' END AS freight_band
    FROM order_headers
)
SELECT order_id,
    dense_rank() OVER (
        ORDER BY channel NULLS FIRST, pay_method NULLS FIRST, is_rush NULLS FIRST, freight_band NULLS FIRST
    ) AS junk_key,
    channel, pay_method, is_rush, freight_band
FROM banded
