WITH RECURSIVE lines AS (SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL),
headers AS (SELECT DISTINCT * FROM order_headers),
facts AS (
    SELECT account_id AS account, branch_id AS branch, channel, date_trunc('month', booked_at) AS month,
        product_id AS product
    FROM lines LEFT JOIN headers USING (order_id)
),
combinations AS (
    SELECT grouping(account, branch, channel, month, product) AS left_out
    FROM facts
    GROUP BY CUBE (account, branch, channel, month, product)
),
sizes AS (
    SELECT mask, count(left_out) AS row_count,
        array_to_string(list_filter(['account', 'branch', 'channel', 'month', 'product'],
            lambda name, position: mask & (32 >> position) = 0), ',') AS grain
    FROM range(31) AS masks(mask) LEFT JOIN combinations ON left_out = mask
    GROUP BY mask
),
-- costs[m + 1] is the cost of the grouping with mask m, which a candidate answers if it leaves out no more.
picks AS (
    SELECT 0 AS round_no, []::VARCHAR[] AS chosen, 0::BIGINT AS row_count, 0::BIGINT AS benefit,
        list_resize([]::BIGINT[], 31, count(*)) AS costs
    FROM facts
    UNION ALL
    SELECT round_no + 1, list_append(chosen, grain), row_count, (list_sum(costs) - list_sum(lowered))::BIGINT, lowered
    FROM (
        SELECT round_no, chosen, costs, grain, sizes.row_count,
            list_transform(costs, lambda cost, position:
                if((position - 1) & mask = mask, least(cost, sizes.row_count), cost)) AS lowered
        FROM picks JOIN sizes ON NOT list_contains(chosen, grain)
        WHERE round_no < 5
    )
    QUALIFY row_number() OVER (ORDER BY list_sum(lowered), grain) = 1
)
SELECT round_no, chosen[-1] AS grain, row_count, benefit, list_sum(costs)::BIGINT AS total_cost
FROM picks
WHERE round_no > 0
