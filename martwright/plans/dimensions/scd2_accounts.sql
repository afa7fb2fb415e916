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
first_keys AS (
    SELECT account_id, valid_from, row_number() OVER (ORDER BY account_id, valid_from) AS first_key
    FROM versions
    WHERE state = 'old'
)
SELECT account_id, valid_from, valid_to, is_current,
    coalesce(first_key, (SELECT count(*) FROM first_keys)
        + row_number() OVER (PARTITION BY first_key IS NULL ORDER BY account_id, valid_from)) AS account_key,
    segment, city
FROM versions LEFT JOIN first_keys USING (account_id, valid_from)
WHERE state = 'new'
