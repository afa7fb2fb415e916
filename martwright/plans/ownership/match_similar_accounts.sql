-- DuckDB's levenshtein counts bytes, so the characters of each pair are first recoded to single bytes.
WITH accounts AS (
    SELECT account_id,
        translate(COLUMNS(['account_name', 'city']),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9), 'abcdefghijklmnopqrstuvwxyz')
    FROM account_extracts
    WHERE source_system = 'crm'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extract_date DESC) = 1
),
pairs AS (
    SELECT one.account_id, other.account_id AS other_account_id, one.account_name AS name,
        other.account_name AS other_name,
        array_to_string(list_distinct(string_split(one.account_name || other.account_name, '')), '') AS alphabet,
        (SELECT string_agg(chr(code::INT), '' ORDER BY code) FROM range(1, 128) AS codes(code)) AS single_bytes
    FROM accounts AS one JOIN accounts AS other ON one.city = other.city AND one.account_id < other.account_id
    WHERE one.city <> '' AND one.account_name <> '' AND other.account_name <> ''
        AND abs(length(one.account_name) - length(other.account_name)) <= 2
)
SELECT account_id, other_account_id,
    levenshtein(translate(name, alphabet, single_bytes), translate(other_name, alphabet, single_bytes))::INT AS distance
FROM pairs
WHERE distance <= 2
