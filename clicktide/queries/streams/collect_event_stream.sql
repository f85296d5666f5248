SELECT
    request_id, event_index, day,
    user_id, event_type, page_url, referrer, ip_address, user_agent, ts_ms, duration_ms
FROM logged_events
