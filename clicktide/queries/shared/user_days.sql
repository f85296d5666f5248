-- One row per user and active day, with the user's funnel depth that day.
SELECT user_id, day_no, day, max(url_step) AS depth
FROM dated_events
WHERE user_id IS NOT NULL
GROUP BY ALL
