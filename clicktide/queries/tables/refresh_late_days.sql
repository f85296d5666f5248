WITH returns AS (
    SELECT base.day, count(*) AS return_days
    FROM user_days AS base
    JOIN user_days AS later
        ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 1 AND 7
    GROUP BY ALL
), loads AS (
    SELECT *, received_at < TIMESTAMP '2025-11-10' AS early
    FROM dated_events
    WHERE user_id IS NOT NULL
)
SELECT
    day,
    bool_or(NOT early) AS touched,
    nullif(count(*) FILTER (early), 0) AS pv_before,
    nullif(count(DISTINCT user_id) FILTER (early), 0) AS uv_before,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    count(DISTINCT user_id) FILTER (url_step = 3) AS checkout_users,
    coalesce(any_value(return_days), 0) AS return_days
FROM loads
LEFT JOIN returns USING (day)
GROUP BY day
