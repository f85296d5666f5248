WITH members AS (
    SELECT user_id, min(day) AS cohort_day, min(day_no) AS first_no FROM user_days GROUP BY user_id
), followed AS (
    SELECT *, unnest(range(8))::INT AS day_offset FROM members
)
SELECT
    cohort_day,
    day_offset,
    count(*) AS cohort_users,
    count(day_no) AS users,
    count(day_no) / count(*) AS rate
FROM followed
LEFT JOIN user_days ON user_days.user_id = followed.user_id AND day_no = first_no + day_offset
GROUP BY cohort_day, day_offset
