SELECT
    request_id,
    if(decision IN ('malformed', 'empty'), decision, 'ok') AS status,
    count(event_index) AS total,
    count(*) FILTER (decision = 'accepted') AS success,
    count(*) FILTER (decision IN ('no_user', 'no_time')) AS failed
FROM vetted_events
WHERE endpoint = 'batch'
GROUP BY ALL
