WITH asked AS (
    SELECT request_id, day || lpad(unnest(range(24))::VARCHAR, 2, '0') AS hour
    FROM checked_requests
    WHERE route = 'hourly'
)
SELECT request_id, hour, pv, uv, total_events
FROM asked
JOIN stored_rows ON result_table = 'hourly_stats' AND row_key = hour
