WITH RECURSIVE lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
revenue AS (
    SELECT account_id AS member_id, sum(amount) AS amount FROM lines JOIN headers USING (order_id) GROUP BY ALL
),
members AS (
    SELECT account_id, account_id AS member_id FROM account_owners
    UNION
    SELECT members.account_id, child.account_id FROM members JOIN account_owners AS child ON parent_id = member_id
)
SELECT account_id, coalesce(sum(amount) FILTER (member_id = account_id), 0) AS own_revenue,
    count(*) AS group_size, coalesce(sum(amount), 0) AS group_revenue
FROM members LEFT JOIN revenue USING (member_id)
GROUP BY account_id
