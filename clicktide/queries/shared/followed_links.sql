-- The links between the shop's own pages that visitors followed.
SELECT
    substr(referrer, length('https://shop.example') + 1) AS src,
    page_url AS dst,
    count(*) AS weight
FROM log_events
WHERE starts_with(referrer, 'https://shop.example/') AND src <> dst
GROUP BY ALL
