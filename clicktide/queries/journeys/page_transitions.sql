SELECT
    url AS from_url,
    next_url AS to_url,
    count(*) AS moves,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM page_views
WHERE url <> next_url
GROUP BY url, next_url
