SELECT
    request_id, vetted.decision AS status, logged.user_id, logged.ts_ms, logged.own_dir AS log_dir
FROM vetted_events AS vetted
LEFT JOIN logged_events AS logged USING (request_id)
WHERE vetted.endpoint = 'event'
