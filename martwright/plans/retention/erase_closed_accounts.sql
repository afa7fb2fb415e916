WITH erased AS (
    SELECT account_id FROM account_log
    GROUP BY account_id
    HAVING arg_max(op, (effective_at, seq)) = 'D' AND max(effective_at) < TIMESTAMP '2024-07-01'
),
remaining AS (
    SELECT 'account_log' AS table_name, account_id FROM account_log ANTI JOIN erased USING (account_id)
    UNION ALL BY NAME
    SELECT 'account_extracts' AS table_name, account_id FROM account_extracts ANTI JOIN erased USING (account_id)
    UNION ALL BY NAME
    SELECT 'account_owners' AS table_name, account_id, if(parent_id IN (FROM erased), NULL, parent_id) AS link
    FROM account_owners ANTI JOIN erased USING (account_id)
    UNION ALL BY NAME
    SELECT 'order_headers' AS table_name, freight,
        if(headers.account_id IN (FROM erased), NULL, headers.account_id) AS account_id,
        if(ship_account_id IN (FROM erased), NULL, ship_account_id) AS link,
        if(headers.account_id IN (FROM erased) OR ship_account_id IN (FROM erased), NULL, note) AS note
    FROM order_headers AS headers
)
SELECT table_name, account_id, count(*) AS row_count, count(link) AS link_count, count(note) AS note_count,
    coalesce(sum(freight), 0) AS freight
FROM remaining
GROUP BY ALL
