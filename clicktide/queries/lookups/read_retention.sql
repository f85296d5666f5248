SELECT request_id, day AS base_day, substr(row_key, 10) AS active_day, users
FROM checked_requests
JOIN stored_rows ON result_table = 'user_retention' AND substr(row_key, 1, 9) = day || '_'
WHERE route = 'retention'
