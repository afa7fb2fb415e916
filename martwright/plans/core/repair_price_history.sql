WITH boundaries AS (
    SELECT product_id, price_kind, valid_from AS starts_on FROM product_prices
    UNION
    SELECT product_id, price_kind, valid_to FROM product_prices WHERE valid_to IS NOT NULL
),
winners AS (
    SELECT boundaries.*, price_id IS NOT NULL AS is_covered, price
    FROM boundaries
    LEFT JOIN product_prices AS prices
        ON prices.product_id = boundaries.product_id AND prices.price_kind = boundaries.price_kind
        AND prices.valid_from <= starts_on AND starts_on < coalesce(prices.valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY boundaries.product_id, boundaries.price_kind, starts_on ORDER BY valid_from DESC, price_id DESC
    ) = 1
),
turning_points AS (
    SELECT * FROM winners
    WINDOW timeline AS (PARTITION BY product_id, price_kind ORDER BY starts_on)
    QUALIFY is_covered IS DISTINCT FROM lag(is_covered) OVER timeline
        OR price IS DISTINCT FROM lag(price) OVER timeline
)
SELECT product_id, price_kind, starts_on AS valid_from,
    lead(starts_on) OVER (PARTITION BY product_id, price_kind ORDER BY starts_on) AS valid_to, price
FROM turning_points
QUALIFY is_covered
