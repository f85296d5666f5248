SELECT hour, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM dated_events
WHERE user_id IS NOT NULL
GROUP BY hour
