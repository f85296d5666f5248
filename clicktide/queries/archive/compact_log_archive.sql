SELECT
    day,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(DISTINCT (log_dir, file_name)) AS source_files,
    count(*) FILTER (log_dir <> own_dir) AS moved,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms
FROM dated_lines
GROUP BY day
