SELECT day, step, url, count(DISTINCT user_id) AS users
FROM dated_lines
JOIN main_funnel ON url_step >= step
WHERE user_id IS NOT NULL
GROUP BY ALL
