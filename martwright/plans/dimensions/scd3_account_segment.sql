WITH changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
live AS (
    SELECT account_id, segment AS current_segment FROM changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC) = 1 AND op <> 'D'
),
updates AS (
    SELECT account_id, effective_at, segment,
        lead(effective_at) OVER (PARTITION BY account_id ORDER BY effective_at) AS changed_at
    FROM changes
    WHERE op <> 'D'
),
last_different AS (
    SELECT account_id, segment AS previous_segment, changed_at FROM updates JOIN live USING (account_id)
    WHERE segment IS DISTINCT FROM current_segment
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC) = 1
)
SELECT account_id, current_segment AS segment, previous_segment, changed_at
FROM live LEFT JOIN last_different USING (account_id)
