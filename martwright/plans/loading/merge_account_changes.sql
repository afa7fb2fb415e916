SELECT account_id, seq, effective_at, account_name, segment, city, credit_limit
FROM account_log
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC, seq DESC) = 1 AND op <> 'D'
