SELECT hour, day, count(*) AS pv, count(DISTINCT user_id) AS uv, count(*) AS total_events
FROM dated_lines
WHERE user_id IS NOT NULL
GROUP BY hour, day
