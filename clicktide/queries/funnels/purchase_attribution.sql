SELECT
    purchase.user_id,
    purchase.ts_ms,
    coalesce(first(touch.outside_host ORDER BY touch.ts_ms DESC, touch.outside_host), '(direct)')
        AS source,
    max(touch.ts_ms) AS touch_ts_ms
FROM (SELECT * FROM dated_events WHERE event_type = 'purchase' AND user_id IS NOT NULL) AS purchase
LEFT JOIN (SELECT * FROM dated_events WHERE outside_host IS NOT NULL) AS touch
    ON touch.user_id = purchase.user_id
    AND touch.ts_ms BETWEEN purchase.ts_ms - 604800000 AND purchase.ts_ms
GROUP BY 1, 2
