WITH loads(load_id, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-01-02'), (3, TIMESTAMP '2024-10-01'),
        (4, TIMESTAMP 'infinity')
),
known_orders AS (
    SELECT load_id, cutoff, order_id, branches.branch_id,
        coalesce(arg_max(op, (effective_at, seq)), 'D') = 'D' AS lacks_account
    FROM loads
    JOIN (SELECT DISTINCT * FROM order_headers) AS headers ON headers.logged_at < cutoff
    LEFT JOIN branches ON branches.branch_id = headers.branch_id
    LEFT JOIN account_log AS log
        ON log.account_id = headers.account_id AND log.logged_at < cutoff AND effective_at <= ordered_at
    GROUP BY ALL
)
SELECT load_id, date_trunc('month', booked_at)::DATE AS month_start, branch_id, count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity, sum(amount) AS amount, count(*) FILTER (lacks_account) AS unknown_account_lines
FROM (SELECT DISTINCT * FROM order_lines)
JOIN known_orders USING (order_id)
WHERE logged_at < cutoff AND (voided_at IS NULL OR voided_at >= cutoff)
GROUP BY ALL
