WITH stored AS (
    SELECT *, substr(row_key, 1, 8) AS day FROM stored_rows
), daily AS (
    SELECT day, pv, uv FROM stored WHERE result_table = 'daily_stats' AND row_key = day
), hours AS (
    SELECT day, sum(pv)::BIGINT AS hours_pv, max(uv) AS peak_uv, sum(uv)::BIGINT AS hours_uv
    FROM stored
    WHERE result_table = 'hourly_stats' AND regexp_full_match(row_key, '[0-9]{8}([01][0-9]|2[0-3])')
    GROUP BY day
), bases AS (
    SELECT day, users
    FROM stored
    WHERE result_table = 'user_retention' AND row_key = day || '_' || day
), steps AS (
    SELECT day, max(step_users) AS funnel_users, count(*) FILTER (step_users > previous) AS rising
    FROM (
        SELECT
            *,
            lag(step_users) OVER (PARTITION BY day ORDER BY length(row_key), row_key) AS previous
        FROM stored
        WHERE result_table = 'funnel_stats' AND regexp_full_match(row_key, '.{8}_(0|[1-9][0-9]*)')
    )
    GROUP BY day
)
SELECT day, 'visitors_within_views' AS rule, uv AS found, pv AS bound FROM daily WHERE uv > pv
UNION ALL
SELECT day, 'hours_add_up', hours_pv, pv FROM daily JOIN hours USING (day) WHERE hours_pv <> pv
UNION ALL
SELECT day, 'hour_visitors_within_day', peak_uv, uv
FROM daily JOIN hours USING (day) WHERE peak_uv > uv
UNION ALL
SELECT day, 'day_visitors_within_hours', uv, hours_uv
FROM daily JOIN hours USING (day) WHERE uv > hours_uv
UNION ALL
SELECT day, 'retention_starts_at_visitors', users, uv
FROM daily JOIN bases USING (day) WHERE users <> uv
UNION ALL
SELECT day, 'funnel_within_visitors', funnel_users, uv
FROM daily JOIN steps USING (day) WHERE funnel_users > uv
UNION ALL
SELECT day, 'funnel_narrows', rising, 0 FROM steps WHERE rising > 0
