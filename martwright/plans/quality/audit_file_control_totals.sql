WITH lines AS (
    SELECT *, line_no <> 1 AND body <> '' AND NOT starts_with(body, '#') AS is_record,
        split_part(body, ',', 4) AS fourth_field
    FROM payment_files
    WHERE ends_with(file_name, '.csv')
),
files AS (
    SELECT file_name, count(*) FILTER (is_record) AS record_count,
        coalesce(sum(try_cast(fourth_field AS DECIMAL(16, 2)))
            FILTER (is_record AND regexp_full_match(fourth_field, '-?[0-9]{1,14}\.[0-9]{2}')), 0) AS amount_total,
        list(body ORDER BY line_no) AS bodies
    FROM lines
    GROUP BY file_name
),
with_trailer AS (
    SELECT *, if(regexp_full_match(bodies[-1], '#END,[0-9]{1,18},-?[0-9]{1,14}\.[0-9]{2}'),
        string_split(bodies[-1], ','), NULL) AS trailer
    FROM files
)
SELECT file_name, record_count, amount_total, trailer[2]::BIGINT AS declared_count,
    trailer[3]::DECIMAL(38, 2) AS declared_total,
    CASE WHEN trailer IS NULL THEN 'no_trailer' WHEN declared_count <> record_count THEN 'count_mismatch'
        WHEN declared_total <> amount_total THEN 'total_mismatch' ELSE 'ok' END AS verdict,
    nullif(min(file_name) OVER (PARTITION BY bodies), file_name) AS copy_of
FROM with_trailer
