WITH changes AS (
    SELECT *, coalesce(lag(op) OVER in_time <> 'D', false) AS is_present,
        lag((account_name, segment, city, credit_limit)) OVER in_time AS values_before
    FROM (SELECT *, count(*) AS copies FROM account_log GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY account_id ORDER BY effective_at, seq)
),
tests AS (
    SELECT seq, account_id, copies > 1 AS redelivered,
        EXISTS (
            FROM account_log AS other
            WHERE other.account_id = changes.account_id
                AND other.logged_at < changes.logged_at AND other.effective_at > changes.effective_at
        ) AS backdated,
        seq < max(seq) OVER (PARTITION BY account_id, effective_at) AS outranked,
        op NOT IN ('I', 'U', 'D') AS unknown_op,
        op = 'I' AND is_present AS insert_of_present,
        op = 'U' AND NOT is_present AS update_of_absent,
        op = 'D' AND NOT is_present AS delete_of_absent,
        op = 'U' AND is_present AND values_before IS NOT DISTINCT FROM (account_name, segment, city, credit_limit)
            AS no_change
    FROM changes
)
SELECT seq, finding, account_id,
    if(finding IN ('redelivered', 'backdated', 'outranked', 'no_change'), 'info', 'error') AS severity
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (seq, account_id)) INTO NAME finding VALUE applies)
WHERE applies
