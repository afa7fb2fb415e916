WITH RECURSIVE contacts AS (
    SELECT account_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM account_extracts
    WHERE contains(email, '@')
    UNION
    SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM account_extracts
    WHERE length(contact) >= 10
),
real_contacts AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (
    SELECT DISTINCT one.account_id AS one_id, other.account_id AS other_id
    FROM real_contacts AS one JOIN real_contacts AS other USING (contact)
),
reaches AS (
    SELECT DISTINCT account_id, account_id AS member_id FROM account_extracts
    UNION
    SELECT account_id, other_id FROM reaches JOIN links ON one_id = member_id
),
records AS (
    SELECT master_id, extract_date, nullif(trim(COLUMNS(['account_name', 'city']), ' '), ''),
        if(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (SELECT contact FROM real_contacts) AND contains(email, '@'), trim(email, ' '), NULL) AS email,
        if(regexp_replace(phone, '[^0-9]', '', 'g') IN (SELECT contact FROM real_contacts), trim(phone, ' '), NULL)
            AS phone,
        row_number() OVER (
            ORDER BY extract_date DESC, list_position(['crm', 'billing', 'shop'], source_system) NULLS LAST,
                account_id, source_system
        ) AS preference
    FROM account_extracts
    JOIN (SELECT account_id, min(member_id) AS master_id FROM reaches GROUP BY account_id) USING (account_id)
)
SELECT master_id, any_value(account_name ORDER BY preference) AS account_name,
    any_value(email ORDER BY preference) AS email, any_value(phone ORDER BY preference) AS phone,
    any_value(city ORDER BY preference) AS city, max(extract_date) AS last_seen
FROM records
GROUP BY master_id
