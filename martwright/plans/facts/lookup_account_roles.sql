WITH changes AS (
    SELECT * FROM account_log
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY seq DESC) = 1
),
turning_points AS (
    SELECT * FROM changes
    WINDOW timeline AS (PARTITION BY account_id ORDER BY effective_at)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER timeline = 'D'
        OR segment IS DISTINCT FROM lag(segment) OVER timeline
        OR city IS DISTINCT FROM lag(city) OVER timeline
        OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER timeline
),
versions AS (
    SELECT account_id, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY account_id ORDER BY effective_at) AS valid_to,
        valid_to IS NULL AS is_current, segment, city, credit_limit
    FROM turning_points
    QUALIFY op <> 'D'
),
keyed AS (SELECT *, row_number() OVER (ORDER BY account_id, valid_from) AS account_key FROM versions),
headers AS (SELECT DISTINCT * FROM order_headers)
SELECT order_id, coalesce(bill.account_key, -1) AS bill_account_key, bill.valid_from AS bill_valid_from,
    coalesce(ship.account_key, -1) AS ship_account_key, ship.valid_from AS ship_valid_from
FROM headers
LEFT JOIN keyed AS bill ON bill.account_id = headers.account_id
    AND bill.valid_from <= ordered_at AND ordered_at < coalesce(bill.valid_to, 'infinity')
LEFT JOIN keyed AS ship ON ship.account_id = headers.ship_account_id
    AND ship.valid_from <= ordered_at AND ordered_at < coalesce(ship.valid_to, 'infinity')
