WITH asked AS (
    SELECT
        *,
        CASE
            WHEN coalesce(limit_text, '') = '' THEN 10
            WHEN regexp_full_match(limit_text, '[0-9]+') THEN try_cast(limit_text AS INT)
        END AS row_limit,
        CASE
            WHEN route IN ('daily', 'daily_range') THEN 'daily_stats'
            WHEN route IN ('top_pages', 'page_detail') THEN 'page_stats'
            WHEN route = 'retention' THEN 'user_retention'
            WHEN route IN ('hourly', 'funnel') THEN route || '_stats'
        END AS result_table,
        if(route = 'daily_range', start_day, day) AS first_day,
        if(route = 'daily_range', end_day, day) AS last_day,
        result_table || first_day || last_day IS NULL
            OR route = 'page_detail' AND url IS NULL
            OR route = 'top_pages' AND row_limit IS NULL AS is_bad
    FROM checked_requests
), items AS (
    SELECT
        request_id, stored.*, (row_number() OVER in_order)::INT AS item_no,
        CASE WHEN route = 'funnel'
            THEN coalesce(floor(users / lag(users) OVER in_order * 100 * 100 + 0.5) / 100, 100)
        END AS rate
    FROM asked
    JOIN job_rows AS stored
        ON stored.result_table = asked.result_table AND stored.day BETWEEN first_day AND last_day
    WHERE NOT is_bad AND (route <> 'page_detail' OR row_key = first_day || '_' || url)
    WINDOW in_order AS (PARTITION BY request_id ORDER BY if(route = 'top_pages', -pv, 0), row_key)
    QUALIFY route <> 'top_pages' OR item_no <= row_limit
)
SELECT
    request_id, coalesce(item_no, 0) AS item_no, route,
    CASE WHEN is_bad THEN 'bad_request' WHEN row_key IS NULL THEN 'empty' ELSE 'ok' END AS status,
    row_key, pv, users, avg_duration, total_events, rate
FROM asked
LEFT JOIN items USING (request_id)
