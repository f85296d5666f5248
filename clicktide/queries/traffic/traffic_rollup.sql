SELECT
    grain,
    bucket,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    (sum(dwell) // count(dwell))::BIGINT AS avg_duration
FROM (
    SELECT
        user_id,
        dwell,
        strftime(date_trunc('week', DATE '1970-01-01' + day_no), '%Y%m%d') AS monday,
        unnest(['hour', 'day', 'week', 'month', 'all']) AS grain,
        unnest([hour, day, monday, substr(day, 1, 6), 'all']) AS bucket
    FROM dated_events
    WHERE user_id IS NOT NULL
)
GROUP BY grain, bucket
