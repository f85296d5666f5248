SELECT
    day,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    (sum(dwell) // count(dwell))::BIGINT AS avg_duration,
    count(*) AS total_events
FROM dated_lines
WHERE user_id IS NOT NULL
GROUP BY day
