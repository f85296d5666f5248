-- One row per posted event, or one for a request without events, with the collector's decision.
WITH texts AS (SELECT request_id AS id, body AS text FROM collector_requests)
SELECT
    request_id,
    endpoint,
    CASE
        WHEN decoded.id IS NULL THEN 'malformed'
        WHEN event_index IS NULL THEN 'empty'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN endpoint = 'event' AND regexp_full_match(user_id, '[\x00-\x20]*') THEN 'no_user'
        WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN 'accepted'
        ELSE 'no_time'
    END AS decision,
    decoded.* EXCLUDE (id, is_array)
FROM collector_requests
LEFT JOIN ({json_events}) AS decoded
    ON decoded.id = request_id AND endpoint = if(decoded.is_array, 'batch', 'event')
