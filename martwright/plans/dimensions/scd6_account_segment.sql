WITH changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
turning_points AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY account_id ORDER BY effective_at)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER timeline = 'D'
        OR segment IS DISTINCT FROM lag(segment) OVER timeline
),
versions AS (
    SELECT account_id, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY account_id ORDER BY effective_at) AS valid_to,
        valid_to IS NULL AS is_current, segment
    FROM turning_points
    QUALIFY op <> 'D'
)
SELECT account_id, valid_from, valid_to, segment,
    lag(segment) OVER (PARTITION BY account_id ORDER BY valid_from) AS previous_segment, current_segment
FROM versions
LEFT JOIN (SELECT account_id, segment AS current_segment FROM versions WHERE is_current) USING (account_id)
