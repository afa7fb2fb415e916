WITH RECURSIVE rooted AS (
    SELECT account_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS status, account_id AS root_id, 0 AS depth
    FROM account_owners
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM account_owners)
    UNION ALL
    SELECT child.account_id, status, root_id, depth + 1
    FROM rooted JOIN account_owners AS child ON child.parent_id = rooted.account_id
),
bridge AS (
    SELECT account_id AS ancestor_id, account_id AS descendant_id, 0 AS depth, 1::DOUBLE AS effective_stake
    FROM rooted
    UNION ALL
    SELECT ancestor_id, account_id, depth + 1, effective_stake * stake::DOUBLE
    FROM bridge JOIN account_owners ON parent_id = descendant_id
)
SELECT * FROM bridge
