SELECT
    day,
    count(*) AS events,
    count(*) FILTER (delay < 0) AS clock_ahead,
    count(*) FILTER (delay > 3600000) AS over_an_hour,
    count(*) FILTER (delay > 86400000) AS over_a_day,
    count(*) FILTER (strftime(received_at, '%Y%m%d') > day) AS after_midnight,
    max(delay) AS longest_delay_ms
FROM (SELECT *, epoch_us(received_at) // 1000 - ts_ms AS delay FROM dated_events)
GROUP BY day
