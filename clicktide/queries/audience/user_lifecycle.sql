WITH days AS (
    SELECT
        day,
        day_no,
        count(*) AS uv,
        count(*) FILTER (last_seen IS NULL) AS new_users,
        count(*) FILTER (last_seen = day_no - 1) AS retained_users,
        count(*) FILTER (last_seen < day_no - 1) AS returning_users
    FROM (
        SELECT *, lag(day_no) OVER (PARTITION BY user_id ORDER BY day_no) AS last_seen
        FROM user_days
    )
    GROUP BY day, day_no
)
SELECT today.* EXCLUDE (day_no), coalesce(earlier.uv, 0) - today.retained_users AS lapsed_users
FROM days AS today
LEFT JOIN days AS earlier ON earlier.day_no = today.day_no - 1
