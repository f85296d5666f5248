WITH nightly AS (SELECT * FROM dated_lines WHERE log_dir = '2025/10/24' AND own_dir = log_dir)
SELECT
    'daily_stats' AS result_table, day AS row_key, count(*) AS pv, count(DISTINCT user_id) AS users
FROM nightly WHERE user_id IS NOT NULL GROUP BY day
UNION ALL
SELECT 'hourly_stats', hour, count(*), count(DISTINCT user_id)
FROM nightly WHERE user_id IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'page_stats', day || '_' || page_url, count(*), count(DISTINCT user_id)
FROM nightly WHERE page_url IS NOT NULL GROUP BY day, page_url
UNION ALL
SELECT 'user_retention', day || '_' || day, NULL, count(DISTINCT user_id)
FROM nightly WHERE user_id IS NOT NULL GROUP BY day
UNION ALL
SELECT 'funnel_stats', day || '_' || step, NULL, count(DISTINCT user_id)
FROM nightly JOIN main_funnel ON url_step >= step WHERE user_id IS NOT NULL GROUP BY day, step
