SELECT
    own_dir AS log_dir,
    json_object(
        'userId', user_id, 'eventType', event_type, 'pageUrl', page_url, 'referrer', referrer,
        'ipAddress', ip_address, 'userAgent', user_agent,
        'timestamp', ts_ms, 'duration', duration_ms
    )::VARCHAR AS line
FROM dated_events
WHERE user_id IS NOT NULL
