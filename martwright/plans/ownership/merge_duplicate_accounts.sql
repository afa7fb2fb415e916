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
)
SELECT account_id, min(member_id) AS master_id, count(*) AS member_count FROM reaches GROUP BY account_id
