WITH fresh(result_table, row_key, pv, uv) AS (
    SELECT 'daily_stats', day, count(*), count(DISTINCT user_id)
    FROM dated_events WHERE user_id IS NOT NULL GROUP BY day
    UNION ALL
    SELECT 'hourly_stats', hour, count(*), count(DISTINCT user_id)
    FROM dated_events WHERE user_id IS NOT NULL GROUP BY hour
    UNION ALL
    SELECT 'page_stats', day || '_' || page_url, count(*), NULL
    FROM dated_events WHERE page_url IS NOT NULL GROUP BY day, page_url
), earlier AS (
    SELECT * FROM stored_rows WHERE result_table IN ('daily_stats', 'hourly_stats', 'page_stats')
)
SELECT
    result_table,
    row_key,
    CASE
        WHEN earlier.pv IS NULL THEN 'inserted'
        WHEN fresh.pv IS NULL THEN 'kept'
        ELSE 'replaced'
    END AS action,
    earlier.pv AS old_pv,
    coalesce(fresh.pv, earlier.pv) AS pv,
    CASE WHEN result_table <> 'page_stats' THEN coalesce(fresh.uv, earlier.uv) END AS uv
FROM fresh
FULL JOIN earlier USING (result_table, row_key)
