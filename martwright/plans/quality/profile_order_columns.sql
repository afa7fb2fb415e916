WITH profiles (column_name, row_count, filled, distinct_count, min_value, max_value) AS (
    SELECT 'order_id', count(*), count(order_id), count(DISTINCT order_id),
        min(order_id)::VARCHAR, max(order_id)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'account_id', count(*), count(account_id), count(DISTINCT account_id),
        min(account_id)::VARCHAR, max(account_id)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'ship_account_id', count(*), count(ship_account_id), count(DISTINCT ship_account_id),
        min(ship_account_id)::VARCHAR, max(ship_account_id)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'branch_id', count(*), count(branch_id), count(DISTINCT branch_id),
        min(branch_id)::VARCHAR, max(branch_id)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'ordered_at', count(*), count(ordered_at), count(DISTINCT ordered_at),
        strftime(min(ordered_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(ordered_at), '%Y-%m-%d %H:%M:%S.%f')
    FROM order_headers
    UNION ALL
    SELECT 'logged_at', count(*), count(logged_at), count(DISTINCT logged_at),
        strftime(min(logged_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(logged_at), '%Y-%m-%d %H:%M:%S.%f')
    FROM order_headers
    UNION ALL
    SELECT 'due_date', count(*), count(due_date), count(DISTINCT due_date),
        min(due_date)::VARCHAR, max(due_date)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'channel', count(*), count(channel), count(DISTINCT channel),
        min(channel)::VARCHAR, max(channel)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'pay_method', count(*), count(pay_method), count(DISTINCT pay_method),
        min(pay_method)::VARCHAR, max(pay_method)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'is_rush', count(*), count(is_rush), count(DISTINCT is_rush),
        min(is_rush)::VARCHAR, max(is_rush)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'currency', count(*), count(currency), count(DISTINCT currency),
        min(currency)::VARCHAR, max(currency)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'freight', count(*), count(freight), count(DISTINCT freight),
        min(freight)::VARCHAR, max(freight)::VARCHAR
    FROM order_headers
    UNION ALL
    SELECT 'note', count(*), count(note), count(DISTINCT note),
        min(note)::VARCHAR, max(note)::VARCHAR
    FROM order_headers
)
SELECT column_name, row_count, row_count - filled AS null_count, distinct_count, min_value, max_value
FROM profiles
