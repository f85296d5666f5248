-- The requests with their dates as day keys, which are null unless the date is real.
SELECT
    *,
    CASE WHEN try_cast(date_text AS DATE)::VARCHAR = date_text AND length(date_text) = 10
        THEN replace(date_text, '-', '') END AS day,
    CASE WHEN try_cast(start_text AS DATE)::VARCHAR = start_text AND length(start_text) = 10
        THEN replace(start_text, '-', '') END AS start_day,
    CASE WHEN try_cast(end_text AS DATE)::VARCHAR = end_text AND length(end_text) = 10
        THEN replace(end_text, '-', '') END AS end_day
FROM stats_requests
