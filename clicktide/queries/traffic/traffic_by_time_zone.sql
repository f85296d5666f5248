WITH zoned AS (
    SELECT
        user_id,
        timezone('UTC', make_timestamp(ts_ms * 1000)) AS instant,
        unnest(['UTC', 'Asia/Shanghai', 'Asia/Kolkata', 'America/New_York']) AS time_zone
    FROM dated_events
    WHERE user_id IS NOT NULL AND day BETWEEN '19000101' AND '99981231'
), bucketed AS (
    SELECT
        user_id,
        time_zone,
        strftime(timezone(time_zone, instant), '%Y%m%d%H') AS local_hour,
        unnest(['hour', 'day']) AS grain,
        unnest([local_hour, substr(local_hour, 1, 8)]) AS bucket
    FROM zoned
)
SELECT time_zone, grain, bucket, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM bucketed
GROUP BY ALL
