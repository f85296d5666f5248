SELECT DISTINCT
    day, user_id, event_type, page_url, referrer, ip_address, user_agent, ts_ms, duration_ms
FROM dated_events
WHERE user_id IS NOT NULL
