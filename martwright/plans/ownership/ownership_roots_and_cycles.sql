WITH RECURSIVE rooted AS (
    SELECT account_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS status, account_id AS root_id, 0 AS depth
    FROM account_owners
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM account_owners)
    UNION ALL
    SELECT child.account_id, status, root_id, depth + 1
    FROM rooted JOIN account_owners AS child ON child.parent_id = rooted.account_id
),
reaches AS (
    SELECT account_id, parent_id AS ancestor_id FROM account_owners ANTI JOIN rooted USING (account_id)
    UNION
    SELECT reaches.account_id, parent_id FROM reaches JOIN account_owners ON account_owners.account_id = ancestor_id
)
SELECT * FROM rooted
UNION ALL
SELECT account_id, if(bool_or(ancestor_id = account_id), 'on_cycle', 'under_cycle'), min(ancestor_id), NULL
FROM reaches
WHERE ancestor_id IN (SELECT account_id FROM reaches WHERE ancestor_id = account_id)
GROUP BY account_id
