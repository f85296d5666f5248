SELECT
    user_id,
    session_no,
    min(ts_ms) AS start_ms,
    max(ts_ms) AS end_ms,
    count(*) AS events,
    count(DISTINCT page_url) AS pages,
    first(page_url ORDER BY ts_ms, page_url) FILTER (page_url IS NOT NULL) AS entry_url,
    last(page_url ORDER BY ts_ms, page_url) FILTER (page_url IS NOT NULL) AS exit_url,
    max(url_step) AS max_step
FROM numbered_events
GROUP BY user_id, session_no
