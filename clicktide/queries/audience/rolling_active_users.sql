SELECT
    ends.day,
    count(DISTINCT user_id) FILTER (active.day_no = ends.day_no) AS dau,
    count(DISTINCT user_id) FILTER (active.day_no > ends.day_no - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT day, day_no FROM user_days) AS ends
JOIN user_days AS active ON active.day_no BETWEEN ends.day_no - 29 AND ends.day_no
GROUP BY ends.day
