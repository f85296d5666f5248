WITH types AS (
    SELECT
        day,
        coalesce(event_type, '(none)') AS event_type,
        count(*) AS events,
        count(DISTINCT user_id) AS users,
        (sum(dwell) // count(dwell))::BIGINT AS avg_duration
    FROM dated_events
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    sum(events) OVER (PARTITION BY day)::BIGINT AS total_events,
    events / total_events AS share
FROM types
