WITH RECURSIVE hops AS (
    SELECT src, dst, 1 AS clicks FROM followed_links
    UNION
    SELECT url, url, 0 FROM (SELECT unnest([src, dst]) AS url FROM followed_links)
    UNION
    SELECT '/home', '/home', 0
), reach(iteration, url, distance) AS (
    SELECT 0, '/home', 0
    UNION ALL
    SELECT iteration + 1, dst, min(distance + clicks)
    FROM reach
    JOIN hops ON src = url
    GROUP BY iteration, dst
    QUALIFY max(min(distance + clicks)) OVER () = iteration + 1
), distances AS (
    SELECT DISTINCT url, distance FROM reach
)
SELECT
    dst AS url,
    here.distance,
    min(src) FILTER (nearer.distance = here.distance - 1) AS via_url
FROM hops
LEFT JOIN distances AS here ON here.url = dst
LEFT JOIN distances AS nearer ON nearer.url = src
GROUP BY dst, here.distance
