SELECT
    result_table,
    row_key,
    substr(row_key, 1, 8) AS day,
    regexp_replace(substr(row_key, 9), '^_', '') AS detail,
    CASE WHEN result_table IN ('daily_stats', 'hourly_stats', 'page_stats') THEN pv END AS pv,
    CASE
        WHEN result_table IN ('daily_stats', 'hourly_stats') THEN uv
        WHEN result_table = 'user_retention' THEN users
        WHEN result_table = 'funnel_stats' THEN step_users
    END AS users
FROM stored_rows
WHERE result_table
    IN ('daily_stats', 'hourly_stats', 'page_stats', 'user_retention', 'funnel_stats')
