WITH searches AS (
    SELECT
        *,
        regexp_extract(url, '^/find\?q=([^&#]*)', 1) AS term
    FROM page_views
    WHERE starts_with(url, '/find?q=')
)
SELECT
    term,
    count(*) AS searches,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (regexp_full_match(next_url, '/products/[^/?#]+/[^/?#]+')) AS product_clicks,
    count(*) FILTER (starts_with(next_url, '/find?q=')) AS searched_again,
    count(*) FILTER (next_url IS NULL) AS exits
FROM searches
GROUP BY term
