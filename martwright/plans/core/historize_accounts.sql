WITH changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
turning_points AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY account_id ORDER BY effective_at)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER timeline = 'D'
        OR account_name IS DISTINCT FROM lag(account_name) OVER timeline
        OR segment IS DISTINCT FROM lag(segment) OVER timeline
        OR city IS DISTINCT FROM lag(city) OVER timeline
        OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER timeline
),
versions AS (
    SELECT account_id, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY account_id ORDER BY effective_at) AS valid_to,
        valid_to IS NULL AS is_current, account_name, segment, city, credit_limit
    FROM turning_points
    QUALIFY op <> 'D'
)
SELECT * FROM versions
