WITH sources AS (
    SELECT user_id, day, first(outside_host ORDER BY ts_ms, outside_host) AS first_host
    FROM dated_events
    WHERE outside_host IS NOT NULL
    GROUP BY user_id, day
)
SELECT
    day,
    coalesce(first_host, '(direct)') AS source,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (url_step >= 0) AS step0_users,
    count(DISTINCT user_id) FILTER (url_step >= 1) AS step1_users,
    count(DISTINCT user_id) FILTER (url_step >= 2) AS step2_users,
    count(DISTINCT user_id) FILTER (url_step >= 3) AS step3_users
FROM dated_events
LEFT JOIN sources USING (user_id, day)
WHERE user_id IS NOT NULL
GROUP BY 1, 2
