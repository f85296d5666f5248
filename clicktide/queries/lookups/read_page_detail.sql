WITH asked AS (
    SELECT request_id, url, CASE WHEN url IS NOT NULL THEN day END AS day
    FROM checked_requests
    WHERE route = 'page_detail'
)
SELECT
    request_id,
    CASE WHEN day IS NULL THEN 'bad_request' WHEN row_key IS NULL THEN 'not_found' ELSE 'ok' END
        AS status,
    day, url, pv
FROM asked
LEFT JOIN stored_rows ON result_table = 'page_stats' AND row_key = day || '_' || url
