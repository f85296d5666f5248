SELECT
    line_id, status,
    user_id, event_type, page_url, referrer, ip_address, user_agent, ts_ms, duration_ms
FROM line_events
