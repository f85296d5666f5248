SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, page_url)::INT AS rank,
    page_url AS url,
    count(*) AS pv,
    count(DISTINCT user_id) AS unique_users,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM dated_events
WHERE page_url IS NOT NULL
GROUP BY day, page_url
QUALIFY rank <= 10
