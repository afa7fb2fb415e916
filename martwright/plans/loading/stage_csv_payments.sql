WITH records AS (
    SELECT file_name, body,
        regexp_full_match(body || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){5}') AS well_formed,
        list_transform(
            regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM payment_files
    WHERE ends_with(file_name, '.csv') AND NOT starts_with(body, '#')
        AND body NOT IN ('', 'payment_id,order_id,paid_at,amount,memo')
),
typed AS (
    SELECT *,
        if(regexp_full_match(fields[1], '[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS payment_id,
        if(regexp_full_match(fields[2], '[0-9]+'), try_cast(fields[2] AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AND fields[3] >= '0001', try_cast(fields[3] AS TIMESTAMP), NULL) AS paid_at,
        if(regexp_full_match(fields[4], '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
            try_cast(fields[4] AS DECIMAL(12, 2)), NULL) AS amount,
        well_formed AND payment_id IS NOT NULL AND (order_id IS NOT NULL OR fields[2] IS NULL)
            AND paid_at IS NOT NULL AND amount IS NOT NULL AS accepted
    FROM records
)
SELECT file_name, accepted, payment_id, order_id, paid_at, amount, fields[5] AS memo, NULL AS raw_record
FROM typed WHERE accepted
UNION ALL
SELECT file_name, accepted, NULL, NULL, NULL, NULL, NULL, body FROM typed WHERE NOT accepted
