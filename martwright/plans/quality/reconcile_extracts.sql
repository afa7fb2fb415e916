WITH crm AS (
    SELECT *, if(regexp_full_match(credit_limit, '[0-9]{1,10}(\.[0-9]{1,2})?'),
        try_cast(credit_limit AS DECIMAL(12, 2)), NULL) AS credit
    FROM account_extracts
    WHERE source_system = 'crm'
),
earliest AS (SELECT * EXCLUDE extract_date FROM crm WHERE extract_date = (SELECT min(extract_date) FROM crm)),
latest AS (SELECT * EXCLUDE extract_date FROM crm WHERE extract_date = (SELECT max(extract_date) FROM crm))
SELECT 'both' AS side, count(*) AS row_count, coalesce(sum(credit), 0) AS credit_total
FROM (FROM earliest INTERSECT ALL FROM latest)
UNION ALL
SELECT 'only_left', count(*), coalesce(sum(credit), 0) FROM (FROM earliest EXCEPT ALL FROM latest)
UNION ALL
SELECT 'only_right', count(*), coalesce(sum(credit), 0) FROM (FROM latest EXCEPT ALL FROM earliest)
