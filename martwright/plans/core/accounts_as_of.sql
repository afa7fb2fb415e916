WITH instants AS (SELECT unnest(['2022-01-01', '2023-01-01', '2024-01-01', '2025-01-01'])::TIMESTAMP AS as_of)
SELECT as_of, account_id, account_name, segment, city, credit_limit
FROM instants JOIN account_log ON effective_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, account_id ORDER BY effective_at DESC, seq DESC) = 1 AND op <> 'D'
