SELECT
    user_id,
    day,
    count(*) AS events,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    count(DISTINCT hour)::INT AS active_hours,
    try_cast(coalesce(sum(dwell), 0) AS BIGINT) AS dwell_ms,
    max(url_step) AS max_step
FROM dated_events
WHERE user_id IS NOT NULL
GROUP BY user_id, day
