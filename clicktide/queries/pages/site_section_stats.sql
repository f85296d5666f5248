WITH paths AS (
    SELECT *, regexp_extract_all(regexp_extract(page_url, '^[^?#]*'), '[^/]+') AS segments
    FROM dated_events
    WHERE page_url IS NOT NULL
), sections AS (
    SELECT
        *,
        unnest(['/', '/' || segments[1], '/' || segments[1] || '/' || segments[2]]) AS section,
        unnest([0, 1, 2]) AS depth
    FROM paths
)
SELECT
    day, section, depth,
    count(*) AS pv,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT page_url) AS pages
FROM sections
WHERE section IS NOT NULL
GROUP BY ALL
