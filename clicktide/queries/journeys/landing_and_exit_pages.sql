SELECT
    url,
    count(*) AS views,
    count(*) FILTER (previous_url IS NULL) AS entries,
    count(*) FILTER (next_url IS NULL) AS exits,
    count(*) FILTER (previous_url IS NULL AND next_url IS NULL) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate
FROM page_views
GROUP BY url
