-- Distinct views, each with the pages before and after it in its session.
SELECT
    *,
    CASE WHEN ts_ms - lag(ts_ms) OVER visit <= 1800000 THEN lag(url) OVER visit END AS previous_url,
    CASE WHEN lead(ts_ms) OVER visit - ts_ms <= 1800000 THEN lead(url) OVER visit END AS next_url
FROM (
    SELECT DISTINCT user_id, ts_ms, page_url AS url
    FROM dated_events
    WHERE user_id IS NOT NULL AND page_url IS NOT NULL
)
WINDOW visit AS (PARTITION BY user_id ORDER BY ts_ms, url)
