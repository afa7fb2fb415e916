WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
product_tags AS (
    SELECT DISTINCT product_id,
        translate(trim(raw_tag, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
    FROM (SELECT product_id, unnest(tags) AS raw_tag FROM product_catalog)
    WHERE tag <> ''
),
bridge AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS tag_count FROM product_tags),
by_tag_count AS (
    SELECT tag, coalesce(tag_count, 1) AS shared_by, count(*) AS line_count, sum(amount) AS amount
    FROM lines LEFT JOIN bridge USING (product_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT tag, sum(line_count)::BIGINT AS line_count, sum(amount) AS impact_revenue,
    fsum(amount::DOUBLE / shared_by) AS weighted_revenue
FROM by_tag_count
GROUP BY tag
