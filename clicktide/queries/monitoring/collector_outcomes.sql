SELECT
    strftime(received_at, '%Y%m%d') AS day,
    endpoint,
    if(endpoint IN ('event', 'batch'), decision, 'unknown_endpoint') AS outcome,
    count(DISTINCT request_id) AS requests,
    count(event_index) AS events
FROM vetted_events
JOIN collector_requests USING (request_id, endpoint)
GROUP BY ALL
