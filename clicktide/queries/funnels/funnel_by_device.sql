SELECT
    day,
    CASE
        WHEN coalesce(user_agent, '') = '' THEN 'unknown'
        WHEN regexp_matches(user_agent, '[Bb][Oo][Tt]') THEN 'bot'
        WHEN regexp_matches(user_agent, '[Tt][Aa][Bb][Ll][Ee][Tt]') THEN 'tablet'
        WHEN regexp_matches(user_agent, '[Mm][Oo][Bb][Ii][Ll][Ee]') THEN 'mobile'
        ELSE 'desktop'
    END AS device,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    count(DISTINCT user_id) FILTER (url_step >= 0) AS step0_users,
    count(DISTINCT user_id) FILTER (url_step >= 1) AS step1_users,
    count(DISTINCT user_id) FILTER (url_step >= 2) AS step2_users,
    count(DISTINCT user_id) FILTER (url_step >= 3) AS step3_users
FROM dated_events
WHERE user_id IS NOT NULL
GROUP BY 1, 2
