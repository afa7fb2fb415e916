WITH cells(name, value) AS (
    SELECT 'account_log.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM account_log) ON seq, account_id)
    UNION ALL
    SELECT 'account_extracts.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM account_extracts) ON account_id)
    UNION ALL
    SELECT 'account_owners.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM account_owners) ON account_id, parent_id)
    UNION ALL
    SELECT 'product_catalog.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM product_catalog) ON product_id, category_id, department_id)
    UNION ALL
    SELECT 'product_prices.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM product_prices) ON price_id, product_id)
    UNION ALL
    SELECT 'order_headers.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM order_headers) ON order_id, account_id, ship_account_id, branch_id)
    UNION ALL
    SELECT 'order_lines.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM order_lines) ON order_id, product_id)
    UNION ALL
    SELECT 'order_milestones.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM order_milestones) ON event_id, order_id)
    UNION ALL
    SELECT 'stock_moves.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM stock_moves) ON move_id, branch_id, product_id)
    UNION ALL
    SELECT 'branches.' || name, value
    FROM (UNPIVOT (SELECT DISTINCT * FROM branches) ON branch_id)
),
counted AS (SELECT name, value, count(*) AS uses FROM cells GROUP BY ALL),
totals AS (SELECT name, count(*) AS value_count, sum(uses) AS row_count FROM counted GROUP BY name),
pairs AS (
    SELECT child.name AS child_column, parent.name AS parent_column, count(*) AS shared_values,
        sum(child.uses) AS matched_rows
    FROM counted AS child JOIN counted AS parent ON child.value = parent.value AND child.name <> parent.name
    GROUP BY ALL
)
SELECT child_column, parent_column, child.value_count AS child_values, parent.value_count AS parent_values,
    shared_values, (child.row_count - matched_rows)::BIGINT AS orphan_rows, shared_values / child_values AS coverage,
    parent.row_count = parent.value_count AS parent_unique,
    parent_unique AND 20 * shared_values >= 19 * child_values AS is_candidate
FROM pairs
JOIN totals AS child ON child.name = child_column
JOIN totals AS parent ON parent.name = parent_column
