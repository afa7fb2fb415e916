WITH taken AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (
    SELECT user_id, ts AS started_at
    FROM (SELECT DISTINCT user_id, ts FROM taken)
    QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)
)
SELECT taken.user_id, row_number() OVER (PARTITION BY taken.user_id ORDER BY started_at) AS session_no, started_at,
    max(ts) AS ended_at, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
    first(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS entry_type,
    last(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS exit_type,
    (epoch_us(min(ts) FILTER (event_type = 'purchase')) - epoch_us(started_at)) // 1000000 AS seconds_to_purchase
FROM taken ASOF JOIN starts ON taken.user_id = starts.user_id AND ts >= started_at
GROUP BY taken.user_id, started_at
