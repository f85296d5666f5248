WITH grid AS (
    SELECT day, day_no, lpad(unnest(range(24))::VARCHAR, 2, '0') AS hour_of_day
    FROM (SELECT DISTINCT day, day_no FROM user_days)
), hours AS (
    SELECT
        grid.day || hour_of_day AS hour,
        grid.day_no,
        hour_of_day,
        count(user_id) AS pv,
        count(DISTINCT user_id) AS uv
    FROM grid
    LEFT JOIN dated_events ON dated_events.hour = grid.day || hour_of_day
    GROUP BY 1, 2, 3
)
SELECT
    hour,
    pv,
    uv,
    median(pv) OVER (
        PARTITION BY hour_of_day ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE
        WHEN baseline >= 10 AND 3 * pv < baseline THEN 'drop'
        WHEN baseline >= 10 AND pv > 3 * baseline THEN 'spike'
        ELSE 'none'
    END AS alert
FROM hours
