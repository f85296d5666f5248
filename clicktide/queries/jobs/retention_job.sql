WITH active AS (SELECT DISTINCT user_id, day_no, day FROM dated_lines)
SELECT base.day AS base_day, later.day AS active_day, count(*) AS users
FROM active AS base
JOIN active AS later ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 0 AND 7
GROUP BY ALL
