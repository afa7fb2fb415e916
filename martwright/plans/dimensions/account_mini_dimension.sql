WITH banded AS (
    SELECT *, CASE WHEN credit_limit >= 10000 THEN 'large' WHEN credit_limit >= 2500 THEN 'medium'
        WHEN credit_limit IS NOT NULL THEN 'small' END AS credit_band
    FROM account_log
),
changes AS (
    SELECT * FROM banded
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
turning_points AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY account_id ORDER BY effective_at)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER timeline = 'D'
        OR segment IS DISTINCT FROM lag(segment) OVER timeline
        OR credit_band IS DISTINCT FROM lag(credit_band) OVER timeline
),
versions AS (
    SELECT account_id, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY account_id ORDER BY effective_at) AS valid_to,
        valid_to IS NULL AS is_current, segment, credit_band
    FROM turning_points
    QUALIFY op <> 'D'
)
SELECT account_id, valid_from, valid_to,
    dense_rank() OVER (ORDER BY segment NULLS FIRST, credit_band NULLS FIRST) AS profile_key, segment, credit_band
FROM versions
