WITH visits AS (
    SELECT page_url AS url, CASE WHEN duration_ms >= 0 THEN duration_ms END AS dwell
    FROM log_events
    WHERE page_url IS NOT NULL
), placed AS (
    SELECT
        *,
        100 * count(dwell) OVER (PARTITION BY url ORDER BY dwell) AS at_or_below,
        count(dwell) OVER (PARTITION BY url) AS known
    FROM visits
)
SELECT
    url,
    count(dwell) AS known_count,
    count(*) - count(dwell) AS unknown_count,
    (sum(dwell) // count(dwell))::BIGINT AS avg_duration,
    min(dwell) FILTER (at_or_below >= 50 * known) AS p50_ms,
    min(dwell) FILTER (at_or_below >= 90 * known) AS p90_ms,
    min(dwell) FILTER (at_or_below >= 99 * known) AS p99_ms
FROM placed
GROUP BY url
