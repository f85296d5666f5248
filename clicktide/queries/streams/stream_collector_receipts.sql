SELECT
    request_id,
    endpoint,
    CASE
        WHEN endpoint NOT IN ('event', 'batch') THEN 'unknown_endpoint'
        WHEN endpoint = 'event' OR decision IN ('malformed', 'empty') THEN decision
        ELSE 'ok'
    END AS status,
    count(event_index) AS total,
    count(*) FILTER (decision = 'accepted') AS success,
    count(*) FILTER (decision IN ('no_user', 'no_time')) AS failed
FROM vetted_events
GROUP BY ALL
