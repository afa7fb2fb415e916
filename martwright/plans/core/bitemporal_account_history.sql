-- Replays each account's history at every moment at which something about it was logged.
WITH moments AS (
    SELECT account_id, moment,
        lead(moment, 1, 'infinity') OVER (PARTITION BY account_id ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT account_id, logged_at AS moment FROM account_log)
),
counting AS (
    SELECT * FROM moments JOIN account_log USING (account_id)
    WHERE logged_at <= moment
    QUALIFY row_number() OVER (PARTITION BY account_id, moment, effective_at ORDER BY seq DESC) = 1
),
assertions AS (
    SELECT *, lead(effective_at) OVER (PARTITION BY account_id, moment ORDER BY effective_at) AS valid_to
    FROM counting
    QUALIFY op <> 'D'
)
SELECT seq, min(moment) AS known_from, nullif(max(next_moment), 'infinity') AS known_to, account_id,
    effective_at AS valid_from, valid_to, segment, credit_limit
FROM assertions
GROUP BY seq, account_id, effective_at, valid_to, segment, credit_limit
