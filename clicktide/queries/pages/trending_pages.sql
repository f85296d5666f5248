WITH page_days AS (
    SELECT day, day_no, page_url AS url, count(*) AS pv
    FROM dated_events
    WHERE page_url IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT today.*, coalesce(earlier.pv, 0) AS previous_pv, today.pv - previous_pv AS gain
    FROM page_days AS today
    LEFT JOIN page_days AS earlier ON earlier.url = today.url AND earlier.day_no = today.day_no - 1
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY gain DESC, url)::INT AS rank,
    url, pv, previous_pv, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
