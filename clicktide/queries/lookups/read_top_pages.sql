WITH asked AS (
    SELECT
        request_id,
        day,
        CASE
            WHEN coalesce(limit_text, '') = '' THEN 10
            WHEN regexp_full_match(limit_text, '[0-9]+') THEN try_cast(limit_text AS INT)
        END AS row_limit
    FROM checked_requests
    WHERE route = 'top_pages'
), ranked AS (
    SELECT
        substr(row_key, 1, 9) AS prefix,
        substr(row_key, 10) AS url,
        pv,
        row_number() OVER (PARTITION BY prefix ORDER BY pv DESC, row_key)::INT AS rank
    FROM stored_rows
    WHERE result_table = 'page_stats'
)
SELECT request_id, rank, day, url, pv
FROM asked
JOIN ranked ON prefix = day || '_' AND rank <= row_limit
