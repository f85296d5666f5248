SELECT
    base.day AS base_day,
    later.day AS active_day,
    count(*) AS users,
    count(*) / max(count(*)) OVER (PARTITION BY base.day) AS rate
FROM user_days AS base
JOIN user_days AS later
    ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 0 AND 7
GROUP BY base.day, later.day
