WITH lines AS (
    SELECT DISTINCT *, date_trunc('month', booked_at)::DATE AS month_start, last_day(booked_at) + 6 AS closed_on
    FROM order_lines
)
SELECT month_start,
    coalesce(sum(amount) FILTER (logged_at < closed_on AND coalesce(voided_at, 'infinity') >= closed_on), 0)
        AS first_reported,
    coalesce(sum(amount) FILTER (logged_at >= closed_on AND voided_at IS NULL), 0) AS logged_since,
    coalesce(sum(amount) FILTER (logged_at < closed_on AND voided_at >= closed_on), 0) AS voided_since,
    first_reported + logged_since - voided_since AS restated
FROM lines
GROUP BY month_start
