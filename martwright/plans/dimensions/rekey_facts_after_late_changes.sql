WITH changes AS (
    SELECT * FROM (
        SELECT 'old' AS state, * FROM account_log WHERE logged_at < '2024-01-01'
        UNION ALL
        SELECT 'new' AS state, * FROM account_log
    )
    QUALIFY row_number() OVER (PARTITION BY state, account_id, effective_at ORDER BY seq DESC) = 1
),
turning_points AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY state, account_id ORDER BY effective_at)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER timeline = 'D'
        OR segment IS DISTINCT FROM lag(segment) OVER timeline
        OR city IS DISTINCT FROM lag(city) OVER timeline
),
versions AS (
    SELECT state, account_id, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY state, account_id ORDER BY effective_at) AS valid_to,
        valid_to IS NULL AS is_current, segment, city
    FROM turning_points
    QUALIFY op <> 'D'
),
stored AS (SELECT DISTINCT order_id, account_id, ordered_at FROM order_headers WHERE logged_at < '2024-01-01')
SELECT order_id, stored.account_id, was.valid_from AS old_valid_from, now.valid_from AS new_valid_from,
    was.segment AS old_segment, now.segment AS new_segment
FROM stored
LEFT JOIN versions AS was ON was.state = 'old' AND was.account_id = stored.account_id
    AND was.valid_from <= ordered_at AND ordered_at < coalesce(was.valid_to, 'infinity')
LEFT JOIN versions AS now ON now.state = 'new' AND now.account_id = stored.account_id
    AND now.valid_from <= ordered_at AND ordered_at < coalesce(now.valid_to, 'infinity')
WHERE was.valid_from IS DISTINCT FROM now.valid_from
