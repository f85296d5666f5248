WITH RECURSIVE reached AS (
    SELECT user_id, day, 0 AS step, min(ts_ms) AS start_ms, min(ts_ms) AS reached_ms
    FROM dated_events
    WHERE user_id IS NOT NULL AND url_step = 0
    GROUP BY user_id, day
    UNION ALL
    SELECT user_id, day, step + 1, start_ms, min(ts_ms)
    FROM reached
    JOIN dated_events USING (user_id, day)
    WHERE url_step = step + 1 AND ts_ms > reached_ms
    GROUP BY user_id, day, step, start_ms
)
SELECT
    day,
    step,
    count(*) AS users,
    (sum(reached_ms - start_ms) // count(*))::BIGINT AS avg_elapsed_ms
FROM reached
GROUP BY day, step
