SELECT
    request_id,
    CASE WHEN day IS NULL THEN 'bad_request' WHEN row_key IS NULL THEN 'not_found' ELSE 'ok' END
        AS status,
    day, pv, uv, avg_duration, total_events
FROM checked_requests
LEFT JOIN stored_rows ON result_table = 'daily_stats' AND row_key = day
WHERE route = 'daily'
