SELECT
    user_id,
    min(ts_ms) AS start_ms,
    max(ts_ms) AS end_ms,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered_events
GROUP BY user_id, session_no
