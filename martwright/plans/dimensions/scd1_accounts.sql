SELECT account_id, row_number() OVER (ORDER BY min(extract_date), account_id) AS account_key,
    last(account_name ORDER BY extract_date) AS account_name, last(segment ORDER BY extract_date) AS segment,
    last(city ORDER BY extract_date) AS city, first(opened_on ORDER BY extract_date) AS opened_on
FROM account_extracts
WHERE source_system = 'crm'
GROUP BY account_id
