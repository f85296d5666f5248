WITH asked AS (
    SELECT request_id, url, CASE WHEN url IS NOT NULL THEN day END AS day
    FROM checked_requests
    WHERE route = 'page_detail'
), viewed AS (
    SELECT
        day, page_url AS url, count(*) AS pv, (sum(dwell) // count(dwell))::BIGINT AS avg_duration,
        count(DISTINCT user_id) AS unique_users
    FROM logged_events
    GROUP BY day, page_url
)
SELECT
    request_id,
    CASE WHEN day IS NULL THEN 'bad_request' WHEN pv IS NULL THEN 'not_found' ELSE 'ok' END
        AS status,
    day, url, pv, avg_duration, unique_users
FROM asked
LEFT JOIN viewed USING (day, url)
