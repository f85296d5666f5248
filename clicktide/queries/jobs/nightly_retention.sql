WITH active AS (SELECT DISTINCT user_id, day FROM dated_lines WHERE own_dir = log_dir)
SELECT base.day AS base_day, nightly.day AS active_day, count(*) AS users
FROM active AS base
JOIN active AS nightly USING (user_id)
WHERE nightly.day = '20251024' AND base.day BETWEEN '20251017' AND '20251024'
GROUP BY ALL
