-- The rows of all five result tables for the events in `counted`.
WITH visits AS (SELECT * FROM counted WHERE user_id IS NOT NULL),
active AS (SELECT DISTINCT user_id, day_no, day FROM visits)
SELECT
    'daily_stats' AS result_table, day AS row_key, day, count(*) AS pv,
    count(DISTINCT user_id) AS users, (sum(dwell) // count(dwell))::BIGINT AS avg_duration,
    count(*) AS total_events
FROM visits GROUP BY day
UNION ALL
SELECT 'hourly_stats', hour, day, count(*), count(DISTINCT user_id), NULL, count(*)
FROM visits GROUP BY day, hour
UNION ALL
SELECT
    'page_stats', day || '_' || page_url, day, count(*), count(DISTINCT user_id),
    (sum(dwell) // count(dwell))::BIGINT, NULL
FROM counted WHERE page_url IS NOT NULL GROUP BY day, page_url
UNION ALL
SELECT 'user_retention', base.day || '_' || later.day, base.day, NULL, count(*), NULL, NULL
FROM active AS base
JOIN active AS later ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 0 AND 7
GROUP BY base.day, later.day
UNION ALL
SELECT 'funnel_stats', day || '_' || step, day, NULL, count(DISTINCT user_id), NULL, NULL
FROM visits JOIN main_funnel ON url_step >= step GROUP BY day, step
