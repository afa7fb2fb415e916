WITH headers AS (SELECT DISTINCT * FROM order_headers),
changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
orders_with_state AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month_start, territory, freight,
        if(op <> 'D', segment, NULL) AS segment,
        CASE WHEN op <> 'D' THEN 'known'
            WHEN headers.account_id IS NULL THEN 'unknown'
            WHEN headers.account_id NOT IN (SELECT account_id FROM account_log) THEN 'inferred'
            ELSE 'unknown' END AS member_state
    FROM headers
    ASOF LEFT JOIN changes ON headers.account_id = changes.account_id AND ordered_at >= effective_at
    LEFT JOIN branches USING (branch_id)
)
SELECT month_start, territory, segment, member_state, count(*) AS order_count, sum(freight) AS freight
FROM orders_with_state
GROUP BY ALL
