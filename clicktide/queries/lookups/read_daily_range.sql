SELECT
    request_id, row_key AS day, pv, uv, avg_duration, total_events,
    count(*) OVER (PARTITION BY request_id) AS day_count
FROM checked_requests
JOIN stored_rows ON result_table = 'daily_stats' AND row_key BETWEEN start_day AND end_day
WHERE route = 'daily_range'
