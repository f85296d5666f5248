WITH carts AS (
    SELECT user_id, day, count(*) AS cart_events, max(ts_ms) AS last_cart_ms
    FROM dated_events
    WHERE user_id IS NOT NULL AND url_step = 2
    GROUP BY user_id, day
)
SELECT carts.*, min(checkouts.ts_ms) AS next_checkout_ms
FROM carts
LEFT JOIN (SELECT * FROM dated_events WHERE url_step = 3) AS checkouts
    ON checkouts.user_id = carts.user_id AND checkouts.ts_ms >= last_cart_ms
GROUP BY ALL
HAVING next_checkout_ms IS NULL OR next_checkout_ms - last_cart_ms > 86400000
