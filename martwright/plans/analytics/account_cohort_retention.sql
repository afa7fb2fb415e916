WITH headers AS (SELECT DISTINCT * FROM order_headers),
cohorts AS (
    SELECT account_id, date_trunc('month', min(ordered_at))::DATE AS cohort_month
    FROM headers
    WHERE account_id IS NOT NULL
    GROUP BY account_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
SELECT cohort_month, date_diff('month', cohort_month, ordered_at)::INT AS months_since, count(*) AS order_count,
    count(DISTINCT account_id) AS active_accounts, cohort_size, active_accounts / cohort_size AS retention
FROM headers JOIN sized USING (account_id)
GROUP BY cohort_month, months_since, cohort_size
