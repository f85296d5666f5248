WITH counted AS (
    SELECT day, step, url, count(*) AS users
    FROM user_days
    JOIN main_funnel ON depth >= step
    GROUP BY ALL
)
SELECT
    *,
    coalesce(
        floor(users / lag(users) OVER (PARTITION BY day ORDER BY step) * 100 * 100 + 0.5) / 100,
        100
    ) AS rate
FROM counted
