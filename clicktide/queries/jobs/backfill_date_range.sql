WITH calendar AS (
    SELECT unnest(generate_series(DATE '2025-10-01', DATE '2025-11-20', INTERVAL 1 DAY)) AS date
), folders AS (
    SELECT
        lines.log_dir,
        count(*) AS input_lines,
        count(dated.user_id) AS pv,
        count(DISTINCT dated.user_id) AS uv,
        count(DISTINCT dated.page_url) AS pages
    FROM log_lines AS lines
    LEFT JOIN dated_lines AS dated
        ON dated.line_id = lines.line_id AND dated.own_dir = lines.log_dir
    GROUP BY ALL
)
SELECT
    strftime(date, '%Y%m%d') AS day,
    if(log_dir IS NULL, 'missing_input', 'done') AS status,
    coalesce(input_lines, 0) AS input_lines,
    pv,
    uv,
    pages
FROM calendar
LEFT JOIN folders ON log_dir = strftime(date, '%Y/%m/%d')
