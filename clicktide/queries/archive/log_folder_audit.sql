SELECT
    lines.log_dir,
    count(DISTINCT lines.file_name) AS file_count,
    count(*) AS line_count,
    count(*) FILTER (lines.status = 'blank') AS blank_lines,
    count(*) FILTER (lines.status = 'error') AS parse_errors,
    count(*) FILTER (lines.status = 'ok' AND dated.day IS NULL) AS no_time,
    count(dated.day) FILTER (dated.user_id IS NULL) AS no_user,
    count(dated.user_id) AS usable,
    count(*) FILTER (regexp_full_match(dated.user_id, '[\x00-\x20]*')) AS blank_user,
    count(dated.user_id) FILTER (dated.page_url IS NULL) AS no_page,
    count(*) FILTER (dated.own_dir <> lines.log_dir) AS misfiled
FROM line_events AS lines
LEFT JOIN dated_lines AS dated USING (line_id)
GROUP BY ALL
