WITH cleaned AS (
    SELECT account_id, extract_date, list_position(['crm', 'billing', 'shop'], source_system) AS priority,
        nullif(trim(account_name, ' '), '') AS account_name,
        nullif(trim(email, ' '), '') AS email,
        nullif(trim(city, ' '), '') AS city
    FROM account_extracts
),
integrated AS (
    SELECT account_id, extract_date,
        arg_min(account_name, priority) AS account_name,
        arg_min(email, priority) FILTER (email IS NOT NULL) AS email,
        arg_min(city, priority) FILTER (city IS NOT NULL) AS city
    FROM cleaned
    WHERE account_name IS NOT NULL AND priority > 0
    GROUP BY ALL
),
every_batch AS (
    SELECT account_id, unnest((SELECT list(DISTINCT extract_date) FROM account_extracts)) AS extract_date
    FROM (SELECT DISTINCT account_id FROM integrated)
),
turning_points AS (
    SELECT * FROM every_batch LEFT JOIN integrated USING (account_id, extract_date)
    WINDOW timeline AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY account_name IS DISTINCT FROM lag(account_name) OVER timeline
        OR email IS DISTINCT FROM lag(email) OVER timeline
        OR city IS DISTINCT FROM lag(city) OVER timeline
)
SELECT account_id, extract_date AS valid_from,
    lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date) AS valid_to,
    valid_to IS NULL AS is_current, account_name, email, city
FROM turning_points
QUALIFY account_name IS NOT NULL
