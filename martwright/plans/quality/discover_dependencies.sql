WITH cells AS (
    SELECT row_id, name, content
    FROM (
        SELECT product_id AS row_id, COLUMNS(* EXCLUDE (tags, packing, description))::VARCHAR FROM product_catalog
    ) UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE row_id)))
),
value_pairs AS (
    SELECT lhs.name AS lhs_column, rhs.name AS rhs_column, lhs.content AS lhs_value, rhs.content AS rhs_value,
        count(*) AS pair_rows
    FROM cells AS lhs JOIN cells AS rhs ON lhs.row_id = rhs.row_id AND lhs.name <> rhs.name
    GROUP BY ALL
),
left_values AS (
    SELECT lhs_column, rhs_column, lhs_value, count(*) AS variants, sum(pair_rows) - max(pair_rows) AS surplus
    FROM value_pairs
    GROUP BY ALL
),
names AS (
    SELECT unnest(['product_id', 'product_name', 'brand', 'category_id', 'category_name', 'department_id',
        'department_name', 'listed_on']) AS name
)
SELECT lhs.name AS lhs_column, rhs.name AS rhs_column, count(variants) AS lhs_values,
    count(*) FILTER (variants > 1) AS violating_values, coalesce(sum(surplus), 0)::BIGINT AS rows_to_remove,
    rows_to_remove = 0 AS holds
FROM names AS lhs
JOIN names AS rhs ON lhs.name <> rhs.name
LEFT JOIN left_values ON left_values.lhs_column = lhs.name AND left_values.rhs_column = rhs.name
GROUP BY lhs.name, rhs.name
