WITH latest AS (
    SELECT *, list_position(['crm', 'billing', 'shop'], source_system) AS priority
    FROM account_extracts
    WHERE priority > 0
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY source_system)
)
SELECT account_id,
    arg_min(account_name, priority) FILTER (account_name IS NOT NULL) AS account_name,
    arg_min(email, priority) FILTER (email IS NOT NULL) AS email,
    arg_min(phone, priority) FILTER (phone IS NOT NULL) AS phone,
    arg_min(city, priority) FILTER (city IS NOT NULL) AS city,
    arg_min(source_system, priority) FILTER (account_name IS NOT NULL) AS name_source,
    arg_min(source_system, priority) FILTER (email IS NOT NULL) AS email_source,
    arg_min(source_system, priority) FILTER (phone IS NOT NULL) AS phone_source,
    arg_min(source_system, priority) FILTER (city IS NOT NULL) AS city_source,
    count(DISTINCT source_system)::INT AS source_count
FROM latest
GROUP BY account_id
