WITH reached AS (
    SELECT DISTINCT funnel, day, user_id, step AS depth
    FROM dated_events
    JOIN funnel_steps ON contains(page_url, step_url)
    WHERE user_id IS NOT NULL
), counted AS (
    SELECT funnel, day, step, step_url AS url, count(DISTINCT user_id) AS users
    FROM reached
    JOIN funnel_steps USING (funnel)
    WHERE depth >= step
    GROUP BY ALL
)
SELECT
    *,
    coalesce(
        floor(users / lag(users) OVER (PARTITION BY funnel, day ORDER BY step) * 100 * 100 + 0.5)
            / 100,
        100
    ) AS rate
FROM counted
