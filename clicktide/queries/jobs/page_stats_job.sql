SELECT
    day,
    page_url AS url,
    count(*) AS pv,
    (sum(dwell) // count(dwell))::BIGINT AS avg_duration,
    count(DISTINCT user_id) AS unique_users
FROM dated_lines
WHERE page_url IS NOT NULL
GROUP BY day, page_url
