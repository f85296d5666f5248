WITH records(job, record_key, figures) AS (
    SELECT 'daily', day, count(*) || chr(9) || count(DISTINCT user_id)
    FROM dated_events WHERE user_id IS NOT NULL GROUP BY day
    UNION ALL
    SELECT 'hourly', hour, count(*) || chr(9) || count(DISTINCT user_id)
    FROM dated_events WHERE user_id IS NOT NULL GROUP BY hour
    UNION ALL
    SELECT 'page', day || '|' || page_url, count(*)::VARCHAR
    FROM dated_events WHERE page_url IS NOT NULL GROUP BY day, page_url
)
SELECT
    job,
    row_number() OVER (PARTITION BY job ORDER BY record_key) AS line_no,
    record_key || chr(9) || figures AS line
FROM records
