WITH active AS (
    SELECT user_id, day_no, max(url_step) AS depth
    FROM dated_lines
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), jobs(job, processed, output_rows, output_total) AS (
    SELECT 'daily', count(*), count(DISTINCT day), count(*)
    FROM dated_lines WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'page', count(*), count(DISTINCT (day, page_url)), count(*)
    FROM dated_lines WHERE page_url IS NOT NULL
    UNION ALL
    SELECT 'hourly', count(*), count(DISTINCT hour), count(*)
    FROM dated_lines WHERE user_id IS NOT NULL
    UNION ALL
    SELECT
        'retention',
        (SELECT count(user_id) FROM dated_lines),
        count(DISTINCT (base.day_no, later.day_no)),
        count(*)
    FROM active AS base
    JOIN active AS later
        ON later.user_id = base.user_id AND later.day_no - base.day_no BETWEEN 0 AND 7
    UNION ALL
    SELECT
        'funnel',
        (SELECT count(user_id) FROM dated_lines WHERE url_step IS NOT NULL),
        count(DISTINCT (day_no, step)),
        count(*)
    FROM active
    JOIN main_funnel ON depth >= step
)
SELECT
    job,
    'ok' AS status,
    (SELECT count(*) FROM line_events) AS input_lines,
    (SELECT count(*) FROM line_events WHERE status = 'error') AS parse_errors,
    processed,
    output_rows,
    output_total
FROM jobs
