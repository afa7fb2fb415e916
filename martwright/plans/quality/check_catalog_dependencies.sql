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
)
SELECT lhs_column, rhs_column, lhs_value, count(*) AS rhs_count, sum(pair_rows)::BIGINT AS row_count
FROM value_pairs
WHERE lhs_column || ' -> ' || rhs_column IN (
    'category_id -> category_name', 'category_id -> department_id', 'department_id -> department_name',
    'category_name -> category_id', 'brand -> department_id'
)
GROUP BY ALL
HAVING count(*) > 1
