SELECT account_id, seq, effective_at, op = 'D' AS is_deleted,
    if(is_deleted, NULL, account_name) AS account_name, if(is_deleted, NULL, segment) AS segment,
    if(is_deleted, NULL, city) AS city, if(is_deleted, NULL, credit_limit) AS credit_limit
FROM account_log
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC, seq DESC) = 1
