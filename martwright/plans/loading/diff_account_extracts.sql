WITH schedule AS (
    SELECT *, lag(extract_date) OVER in_turn AS earlier, lead(extract_date) OVER in_turn AS later
    FROM (SELECT DISTINCT source_system, extract_date FROM account_extracts)
    WINDOW in_turn AS (PARTITION BY source_system ORDER BY extract_date)
),
accounts AS (
    SELECT DISTINCT *, [account_name, email, phone, segment, city, credit_limit, opened_on, extra] AS content
    FROM account_extracts JOIN schedule USING (source_system, extract_date)
),
older AS (SELECT source_system, later AS extract_date, account_id, content FROM accounts WHERE later IS NOT NULL),
newer AS (SELECT * FROM accounts WHERE earlier IS NOT NULL)
SELECT source_system, extract_date, account_id,
    CASE WHEN older.content IS NULL THEN 'I' WHEN newer.content IS NULL THEN 'D' ELSE 'U' END AS op,
    account_name, email, phone, segment, city, credit_limit, opened_on, extra
FROM older FULL JOIN newer USING (source_system, extract_date, account_id)
WHERE older.content IS DISTINCT FROM newer.content
