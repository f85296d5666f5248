WITH RECURSIVE nodes AS (
    SELECT url, sum(in_weight)::BIGINT AS in_weight, sum(out_weight)::BIGINT AS out_weight
    FROM (
        SELECT dst AS url, weight AS in_weight, 0 AS out_weight FROM followed_links
        UNION ALL
        SELECT src, 0, weight FROM followed_links
    )
    GROUP BY url
), flows AS (
    SELECT src, dst, weight / out_weight AS along_link, 0 AS to_everyone
    FROM followed_links
    JOIN nodes ON url = src
    UNION ALL
    SELECT url, url, 0, (out_weight = 0)::INT FROM nodes
), scores(iteration, url, score) AS (
    SELECT 0, url, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT
        iteration + 1,
        dst,
        0.85 * sum(score * along_link)
            + (0.15 + 0.85 * sum(sum(score * to_everyone)) OVER ()) / count(*) OVER ()
    FROM scores
    JOIN flows ON src = url
    WHERE iteration < 20
    GROUP BY iteration, dst
)
SELECT url, score, in_weight, out_weight
FROM scores
JOIN nodes USING (url)
WHERE iteration = 20
