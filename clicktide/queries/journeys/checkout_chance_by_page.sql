WITH RECURSIVE moves AS (
    SELECT url, coalesce(next_url, url) AS looked_up, count(next_url) AS onward, count(*) AS views
    FROM page_views
    GROUP BY ALL
), chances(iteration, page, page_total, chance) AS (
    SELECT 0, url, sum(views), contains(url, '/checkout')::DOUBLE FROM moves GROUP BY url
    UNION ALL
    SELECT
        iteration + 1,
        url,
        sum(views),
        if(contains(url, '/checkout'), 1, sum(chance * onward) / sum(views))
    FROM chances
    JOIN moves ON looked_up = page
    WHERE iteration < 15
    GROUP BY iteration, url
)
SELECT page AS url, page_total::BIGINT AS views, chance FROM chances WHERE iteration = 15
