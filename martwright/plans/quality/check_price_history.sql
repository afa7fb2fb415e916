WITH periods AS (
    SELECT *,
        max(coalesce(valid_to, 'infinity')) OVER (
            PARTITION BY product_id, price_kind ORDER BY valid_from, price_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach,
        count(*) FILTER (valid_to IS NULL) OVER (PARTITION BY product_id, price_kind) AS open_periods
    FROM product_prices
    WHERE valid_to IS NULL OR valid_to > valid_from
),
findings AS (
    SELECT price_id, 'empty' AS finding FROM product_prices WHERE valid_to <= valid_from
    UNION ALL SELECT price_id, 'overlap' FROM periods WHERE valid_from < reach
    UNION ALL SELECT price_id, 'gap' FROM periods WHERE valid_from > reach
    UNION ALL SELECT price_id, 'several_open' FROM periods WHERE valid_to IS NULL AND open_periods > 1
)
SELECT price_id, finding, product_id, price_kind, if(finding = 'gap', 'info', 'error') AS severity
FROM findings JOIN product_prices USING (price_id)
