-- Decodes the JSON value at the start of each of `texts` (id, text) token by token. Gives one row
-- per event, or one without event_index for an empty array. Unparsable texts give no row.
WITH tokens AS (
    SELECT
        id,
        unnest(list) AS token,
        generate_subscripts(list, 1) AS place,
        list[1] = '[' AS is_array
    FROM (
        SELECT id, regexp_extract_all(
            regexp_replace(text, '^[\x00-\x20]+', ''),
            '"(?:[^"\\]|\\.)*"|[^"{}\[\]:, \t\r\n]+|[^ \t\r\n]'
        ) AS list
        FROM texts
    )
    WHERE list[1] IN ('{', '[')
), nested AS (
    SELECT
        *,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER so_far AS depth,
        lead(token) OVER so_far AS next_token,
        lead(token, 2) OVER so_far AS raw
    FROM tokens
    WINDOW so_far AS (PARTITION BY id ORDER BY place)
), first_value_tokens AS (
    SELECT
        *,
        count(*) FILTER (is_array AND depth = 1 AND token = ',')
            OVER (PARTITION BY id ORDER BY place)::INT AS event_index
    FROM nested
    QUALIFY place <= min(place) FILTER (depth = 0) OVER (PARTITION BY id)
), well_formed AS (
    SELECT id, is_array
    FROM first_value_tokens
    GROUP BY ALL
    HAVING json_valid(string_agg(token, ' ' ORDER BY place))
        AND NOT bool_or(token = ',' AND next_token IN ('}', ']'))
        AND NOT bool_or(regexp_matches(token, '^-?(nan|inf)', 'i'))
        AND NOT bool_or(
            is_array AND depth = 1 AND token IN ('[', ',') AND next_token NOT IN ('{', ']')
        )
), entries AS (
    SELECT
        id,
        event_index,
        place,
        json_extract_string(try_cast(token AS JSON), '$') AS name,
        CASE
            WHEN raw[1] = '"' THEN json_extract_string(try_cast(raw AS JSON), '$')
            WHEN raw <> 'null' THEN raw
        END AS string,
        regexp_replace(string, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
        CASE
            WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN try_cast(trimmed AS BIGINT)
            WHEN regexp_full_match(raw, '-?[0-9]+\.[0-9]+')
                THEN try_cast(split_part(raw, '.', 1) AS BIGINT)
            WHEN regexp_matches(raw, '^-?[0-9]')
                THEN try_cast(trunc(try_cast(raw AS DOUBLE)) AS BIGINT)
        END AS number,
        CASE
            WHEN name IN ('timestamp', 'duration') THEN number IS NULL AND trimmed <> ''
            WHEN name IN ('userId', 'eventType', 'pageUrl', 'referrer', 'ipAddress', 'userAgent')
                THEN raw IN ('{', '[')
        END AS spoils
    FROM first_value_tokens
    WHERE next_token = ':' AND depth = 1 + is_array::INT
), fields AS (
    SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY id, event_index, name)
), objects AS (
    SELECT id, event_index FROM first_value_tokens WHERE token = '{' AND depth = 1 + is_array::INT
)
SELECT
    id,
    is_array,
    event_index,
    max(string) FILTER (name = 'userId') AS user_id,
    max(string) FILTER (name = 'eventType') AS event_type,
    max(string) FILTER (name = 'pageUrl') AS page_url,
    max(string) FILTER (name = 'referrer') AS referrer,
    max(string) FILTER (name = 'ipAddress') AS ip_address,
    max(string) FILTER (name = 'userAgent') AS user_agent,
    max(number) FILTER (name = 'timestamp') AS ts_ms,
    max(number) FILTER (name = 'duration') AS duration_ms
FROM well_formed
LEFT JOIN objects USING (id)
LEFT JOIN fields USING (id, event_index)
WHERE id NOT IN (SELECT id FROM entries WHERE spoils)
GROUP BY ALL
