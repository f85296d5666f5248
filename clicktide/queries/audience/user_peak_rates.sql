SELECT
    user_id,
    count(*) AS events,
    count(DISTINCT ip_address) AS addresses,
    max(in_minute) AS peak_events,
    first(ts_ms ORDER BY in_minute DESC, ts_ms) AS peak_end_ms
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE 59999 PRECEDING) AS in_minute
    FROM dated_events
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
