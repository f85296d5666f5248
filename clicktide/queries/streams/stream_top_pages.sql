SELECT
    hour,
    row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, page_url)::INT AS rank,
    page_url AS url,
    count(*) AS pv
FROM dated_events
WHERE page_url IS NOT NULL
GROUP BY hour, page_url
QUALIFY rank <= 10
