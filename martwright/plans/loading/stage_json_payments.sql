-- DuckDB's JSON parser forgives trailing commas and NaN, so those are ruled out apart.
WITH records AS (
    SELECT file_name, body,
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings,
        if(json_valid(body) AND NOT regexp_matches(outside_strings, '(?i),\s*[\]}]|nan|inf'), body, '0') AS doc
    FROM payment_files
    WHERE ends_with(file_name, '.jsonl') AND NOT regexp_full_match(body, '[ \t]*')
),
typed AS (
    SELECT *,
        if(json_type(doc, '$.payment_id') LIKE '%BIGINT',
            try_cast(doc ->> '$.payment_id' AS BIGINT), NULL) AS payment_id,
        if(json_type(doc, '$.order_id') LIKE '%BIGINT', try_cast(doc ->> '$.order_id' AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(doc ->> '$.paid_at', '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AND (doc ->> '$.paid_at') >= '0001', try_cast(doc ->> '$.paid_at' AS TIMESTAMP), NULL) AS paid_at,
        try_cast((doc -> '$.amount')::VARCHAR AS DECIMAL(12, 2)) AS amount,
        doc ->> '$.memo' AS memo,
        try_cast((doc -> '$.charges.fee')::VARCHAR AS DECIMAL(12, 2)) AS fee,
        payment_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL
            AND (order_id IS NOT NULL OR (doc ->> '$.order_id') IS NULL)
            AND coalesce(json_type(doc, '$.charges'), 'NULL') IN ('NULL', 'OBJECT')
            AND (fee IS NOT NULL OR (doc ->> '$.charges.fee') IS NULL) AS accepted
    FROM records
)
SELECT file_name, accepted, payment_id, order_id, paid_at, amount, memo, fee, NULL AS raw_record
FROM typed WHERE accepted
UNION ALL
SELECT file_name, accepted, NULL, NULL, NULL, NULL, NULL, NULL, body FROM typed WHERE NOT accepted
