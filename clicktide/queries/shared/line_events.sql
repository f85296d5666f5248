-- Every archived line with its status and event.
WITH texts AS (SELECT line_id AS id, line AS text FROM log_lines)
SELECT
    log_lines.*,
    CASE
        WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
        WHEN decoded.id IS NULL THEN 'error'
        ELSE 'ok'
    END AS status,
    decoded.* EXCLUDE (id, is_array, event_index)
FROM log_lines
LEFT JOIN ({json_events}) AS decoded ON decoded.id = line_id AND NOT decoded.is_array
