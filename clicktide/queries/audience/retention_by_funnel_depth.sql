SELECT
    base.day,
    coalesce(base.depth, -1) AS depth,
    count(DISTINCT base.user_id) AS users,
    count(later.user_id) FILTER (later.day_no = base.day_no + 1) AS back_next_day,
    count(DISTINCT later.user_id) AS back_within_week
FROM user_days AS base
LEFT JOIN user_days AS later
    ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 1 AND 7
GROUP BY 1, 2
