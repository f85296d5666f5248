WITH asked AS (
    SELECT request_id, day, unnest([0, 1, 2, 3]) AS step
    FROM checked_requests
    WHERE route = 'funnel'
), found AS (
    SELECT
        request_id, step, url_cell AS url, step_users AS users,
        lag(step_users) OVER (PARTITION BY request_id ORDER BY step) AS previous
    FROM asked
    JOIN stored_rows ON result_table = 'funnel_stats' AND row_key = day || '_' || step
)
SELECT
    request_id, step, url, users,
    CASE
        WHEN previous IS NULL THEN 100
        WHEN previous <= 0 THEN 0
        ELSE floor(users / previous * 100 * 100 + 0.5) / 100
    END AS rate
FROM found
