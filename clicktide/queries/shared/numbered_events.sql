-- The events of users, each with the number of its session.
SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms)::INT AS session_no
FROM (
    SELECT
        *,
        coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 1800000, true)::INT
            AS opens
    FROM dated_events
    WHERE user_id IS NOT NULL
)
