WITH runs AS (
    SELECT user_id, day_no - rank() OVER (PARTITION BY user_id ORDER BY day_no) AS run
    FROM user_days
), streaks AS (
    SELECT user_id, max(days)::INT AS longest_streak
    FROM (SELECT user_id, run, count(*) AS days FROM runs GROUP BY ALL)
    GROUP BY user_id
), favourites AS (
    SELECT user_id, first(page_url ORDER BY views DESC, page_url) AS top_url
    FROM (SELECT user_id, page_url, count(*) AS views FROM dated_events GROUP BY ALL)
    WHERE page_url IS NOT NULL
    GROUP BY user_id
)
SELECT
    user_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day)::INT AS active_days,
    longest_streak,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_url) AS pages,
    top_url
FROM dated_events
JOIN streaks USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, longest_streak, top_url
