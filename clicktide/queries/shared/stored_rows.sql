-- One row per stored result row, with the newest value of each of its cells.
WITH newest AS (
    SELECT *, try(decode(cell_value)) AS text
    FROM (
        SELECT * FROM summary_cells WHERE result_table <> 'page_stats'
        UNION ALL BY NAME
        SELECT 'page_stats' AS result_table, * FROM page_cells
    )
    QUALIFY written_ms = max(written_ms) OVER (PARTITION BY result_table, row_key, qualifier)
), counters AS (
    SELECT
        *,
        CASE
            WHEN octet_length(cell_value) = 8 THEN cell_value::BIT::BIGINT
            WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT)
        END AS counter
    FROM newest
)
SELECT
    result_table,
    row_key,
    coalesce(max(counter) FILTER (qualifier = 'pv'), 0) AS pv,
    coalesce(max(counter) FILTER (qualifier = 'uv'), 0) AS uv,
    coalesce(max(counter) FILTER (qualifier = 'avgDuration'), 0) AS avg_duration,
    coalesce(max(counter) FILTER (qualifier = 'totalEvents'), 0) AS total_events,
    coalesce(max(counter) FILTER (qualifier = 'users'), 0) AS users,
    coalesce(max(counter) FILTER (qualifier = 'c'), 0) AS step_users,
    max(text) FILTER (qualifier = 'url') AS url_cell
FROM counters
GROUP BY ALL
