WITH members (entity, entity_id, entity_name, parent_id) AS (
    SELECT 'product', product_id, product_name, category_id FROM product_catalog
    UNION ALL SELECT 'category', category_id, category_name, department_id FROM product_catalog
    UNION ALL SELECT 'department', department_id, department_name, NULL FROM product_catalog
)
SELECT entity, entity_id, entity_name, parent_id, count(*) AS source_rows,
    count(*) OVER (PARTITION BY entity, entity_id) = 1 AS accepted
FROM members
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id, entity_name, parent_id
