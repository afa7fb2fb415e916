WITH mentions AS (
    SELECT account_id, if(logged_at < '2024-01-01', 1, 3) AS load_id FROM account_log WHERE op <> 'D'
    UNION ALL
    SELECT account_id, 2 FROM order_headers WHERE account_id IS NOT NULL
),
members AS (SELECT account_id, min(load_id) AS first_load FROM mentions GROUP BY account_id),
latest AS (
    SELECT * FROM account_log
    WHERE op <> 'D'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC, seq DESC) = 1
)
SELECT account_id, row_number() OVER (ORDER BY first_load, account_id) AS account_key,
    first_load = 2 AS was_inferred, seq IS NULL AS is_inferred, account_name, segment
FROM members LEFT JOIN latest USING (account_id)
