WITH hours AS (
    SELECT day, first(hour ORDER BY views DESC, hour) AS peak_hour
    FROM (SELECT day, hour, count(*) AS views FROM logged_events GROUP BY ALL)
    GROUP BY day
), urls AS (
    SELECT day, first(page_url ORDER BY views DESC, page_url) AS top_url
    FROM (SELECT day, page_url, count(*) AS views FROM logged_events GROUP BY ALL)
    WHERE page_url IS NOT NULL
    GROUP BY day
), day_after AS (
    SELECT DISTINCT user_id, day_no - 1 AS day_no, true AS is_back FROM logged_events
)
SELECT
    day,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    peak_hour,
    top_url,
    count(DISTINCT user_id) FILTER (is_back) AS next_day_users,
    count(DISTINCT user_id) FILTER (url_step >= 0) AS funnel_users,
    count(DISTINCT user_id) FILTER (url_step = 3) AS checkout_users
FROM logged_events
JOIN hours USING (day)
LEFT JOIN urls USING (day)
LEFT JOIN day_after USING (user_id, day_no)
GROUP BY ALL
