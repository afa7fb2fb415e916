WITH stripped AS (
    SELECT DISTINCT account_id, source_system, extract_date,
        nullif(trim(COLUMNS(['account_name', 'segment', 'credit_limit', 'opened_on', 'extra']), ' ' || chr(9)), '')
    FROM account_extracts
),
prepared AS (
    SELECT *,
        translate(segment, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS segment_code,
        replace(replace(credit_limit, ' ', ''), ',', '.') AS credit_text,
        regexp_replace(opened_on, '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$', '\3-\2-\1') AS opened_text,
        -- DuckDB's JSON parser forgives trailing commas and NaN, so those are ruled out apart.
        if(json_valid(extra)
            AND NOT regexp_matches(regexp_replace(extra, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
            extra, '0') AS doc
    FROM stripped
),
typed AS (
    SELECT *,
        list_filter(['retail', 'trade', 'wholesale', 'industry', 'public'],
            lambda name: segment_code IN (name, name[1]))[1] AS typed_segment,
        if(regexp_full_match(credit_text, '[0-9]{1,10}(\.[0-9]{1,2})?'),
            try_cast(credit_text AS DECIMAL(12, 2)), NULL) AS typed_credit,
        if(regexp_full_match(opened_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND opened_text >= '0001',
            try_cast(opened_text AS DATE), NULL) AS typed_opened,
        if(json_type(doc, '$.terms_days') LIKE '%BIGINT', try_cast(doc ->> '$.terms_days' AS INT), NULL) AS terms_days
    FROM prepared
)
SELECT account_id, source_system, extract_date, regexp_replace(account_name, ' +', ' ', 'g') AS account_name,
    typed_segment AS segment, typed_credit AS credit_limit, typed_opened AS opened_on, terms_days,
    nullif(concat_ws(',',
        if(typed.account_name IS NULL, 'account_name', NULL),
        if(typed.credit_limit IS NOT NULL AND typed_credit IS NULL, 'credit_limit', NULL),
        if(typed.opened_on IS NOT NULL AND typed_opened IS NULL, 'opened_on', NULL),
        if(typed.segment IS NOT NULL AND typed_segment IS NULL, 'segment', NULL),
        if(extra IS NOT NULL AND (json_type(doc) <> 'OBJECT'
            OR ((doc ->> '$.terms_days') IS NOT NULL AND terms_days IS NULL)), 'terms_days', NULL)
    ), '') AS failed_rules
FROM typed
